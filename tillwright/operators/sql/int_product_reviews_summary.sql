-- int_product_reviews_summary: what the model returns, stated in plain SQL over the raw source tables (DuckDB).
WITH stg_product_reviews AS (
    SELECT id AS review_id, product_id, customer_id, rating, review_title, review_text, is_verified_purchase,
           created_at, _fivetran_deleted AS is_deleted, _fivetran_synced AS fivetran_synced_at
    FROM ret_product_reviews WHERE (_fivetran_deleted IS NULL OR NOT _fivetran_deleted)
),
int_product_reviews_summary AS (
    SELECT product_id, count(*) AS total_reviews,
           count(*) FILTER (WHERE is_verified_purchase) AS verified_reviews,
           CAST(sum(rating) AS DOUBLE) / count(rating) AS avg_rating,
           min(rating) AS min_rating, max(rating) AS max_rating,
           count(*) FILTER (WHERE rating >= 4) AS positive_reviews,
           count(*) FILTER (WHERE rating <= 2) AS negative_reviews,
           CAST(count(*) FILTER (WHERE is_verified_purchase) AS DOUBLE) / count(*) AS verified_purchase_rate,
           CAST(count(*) FILTER (WHERE rating >= 4) AS DOUBLE) / count(*) AS positive_review_rate,
           min(created_at) AS first_review_date, max(created_at) AS last_review_date
    FROM stg_product_reviews GROUP BY product_id
)
SELECT * FROM int_product_reviews_summary
