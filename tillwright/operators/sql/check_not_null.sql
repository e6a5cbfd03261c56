-- check_not_null: what the model returns, stated in plain SQL over the raw source tables (DuckDB).
WITH stg_order_items AS (
    SELECT id AS order_item_id, order_id, product_id, quantity, unit_price, discount_pct, line_total,
           created_at, _fivetran_deleted AS is_deleted, _fivetran_synced AS fivetran_synced_at
    FROM ret_order_items WHERE (_fivetran_deleted IS NULL OR NOT _fivetran_deleted)
),
check_not_null AS (
    SELECT * FROM stg_order_items WHERE product_id IS NULL
)
SELECT * FROM check_not_null
