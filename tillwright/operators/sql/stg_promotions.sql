-- stg_promotions: what the model returns, stated in plain SQL over the raw source tables (DuckDB).
WITH stg_promotions AS (
    SELECT id AS promotion_id, name AS promotion_name, description AS promotion_description,
           lower(discount_type) AS discount_type, discount_value, min_order_amount, applicable_category_id,
           start_date, end_date, is_active, created_at, _fivetran_deleted AS is_deleted, _fivetran_synced AS fivetran_synced_at
    FROM ret_promotions WHERE (_fivetran_deleted IS NULL OR NOT _fivetran_deleted)
)
SELECT * FROM stg_promotions
