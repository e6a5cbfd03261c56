-- stg_product_reviews: what the model returns, stated in plain SQL over the raw source tables (DuckDB).
WITH stg_product_reviews AS (
    SELECT id AS review_id, product_id, customer_id, rating, review_title, review_text, is_verified_purchase,
           created_at, _fivetran_deleted AS is_deleted, _fivetran_synced AS fivetran_synced_at
    FROM ret_product_reviews WHERE (_fivetran_deleted IS NULL OR NOT _fivetran_deleted)
)
SELECT * FROM stg_product_reviews
