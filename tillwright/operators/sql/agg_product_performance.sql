-- agg_product_performance: what the model returns, stated in plain SQL over the raw source tables (DuckDB).
WITH stg_order_items AS (
    SELECT id AS order_item_id, order_id, product_id, quantity, unit_price, discount_pct, line_total,
           created_at, _fivetran_deleted AS is_deleted, _fivetran_synced AS fivetran_synced_at
    FROM ret_order_items WHERE (_fivetran_deleted IS NULL OR NOT _fivetran_deleted)
),
stg_products AS (
    SELECT id AS product_id, sku, name AS product_name, description AS product_description, subcategory_id,
           brand_name AS brand, unit_price, weight_lbs, is_active, created_at, updated_at, _fivetran_deleted AS is_deleted, _fivetran_synced AS fivetran_synced_at
    FROM ret_products WHERE (_fivetran_deleted IS NULL OR NOT _fivetran_deleted)
),
stg_product_subcategories AS (
    SELECT id AS subcategory_id, category_id, name AS subcategory_name, description AS subcategory_description,
           created_at, updated_at, _fivetran_deleted AS is_deleted, _fivetran_synced AS fivetran_synced_at
    FROM ret_product_subcategories WHERE (_fivetran_deleted IS NULL OR NOT _fivetran_deleted)
),
stg_product_categories AS (
    SELECT id AS category_id, name AS category_name, description AS category_description, created_at,
           updated_at, _fivetran_deleted AS is_deleted, _fivetran_synced AS fivetran_synced_at
    FROM ret_product_categories WHERE (_fivetran_deleted IS NULL OR NOT _fivetran_deleted)
),
int_order_items_enriched AS (
    SELECT oi.order_item_id, oi.order_id, oi.product_id, oi.quantity, oi.unit_price, oi.discount_pct,
           oi.line_total AS line_revenue,
           CAST(oi.line_total * (100 - coalesce(oi.discount_pct, 0)) * 0.01 AS DECIMAL(27,6))
               AS line_revenue_after_discount,
           p.sku, p.product_name, p.brand, p.unit_price AS product_unit_price, p.is_active AS product_is_active,
           s.subcategory_id, s.subcategory_name, c.category_id, c.category_name
    FROM stg_order_items oi
    LEFT JOIN stg_products p ON oi.product_id = p.product_id
    LEFT JOIN stg_product_subcategories s ON p.subcategory_id = s.subcategory_id
    LEFT JOIN stg_product_categories c ON s.category_id = c.category_id
),
stg_orders AS (
    SELECT id AS order_id, customer_id, order_date, lower(status) AS order_status, shipping_method,
           shipping_address, shipping_city, upper(shipping_state) AS shipping_state, shipping_zip,
           subtotal, tax_amount, shipping_cost, total_amount, created_at, updated_at, _fivetran_deleted AS is_deleted, _fivetran_synced AS fivetran_synced_at
    FROM ret_orders WHERE (_fivetran_deleted IS NULL OR NOT _fivetran_deleted)
),
int_orders_enriched AS (
    SELECT order_id, customer_id, order_date, order_status, shipping_method, shipping_address, shipping_city,
           shipping_state, shipping_zip, subtotal, tax_amount, shipping_cost, total_amount, created_at, updated_at,
           coalesce(order_status = 'returned', false) AS is_returned,
           coalesce(order_status = 'cancelled', false) AS is_cancelled,
           coalesce(order_status = 'completed', false) AS is_completed,
           CAST(date_trunc('month', order_date) AS TIMESTAMP) AS order_month,
           CAST(date_trunc('year', order_date) AS TIMESTAMP) AS order_year,
           CAST(dayofweek(order_date) AS INTEGER) AS order_day_of_week
    FROM stg_orders
),
int_products_enriched AS (
    SELECT p.product_id, p.sku, p.product_name, p.product_description, p.brand, p.unit_price, p.weight_lbs,
           p.is_active, s.subcategory_id, s.subcategory_name, c.category_id, c.category_name,
           CASE WHEN p.unit_price >= 100 THEN 'premium' WHEN p.unit_price >= 50 THEN 'mid-range'
                ELSE 'budget' END AS price_tier
    FROM stg_products p
    LEFT JOIN stg_product_subcategories s ON p.subcategory_id = s.subcategory_id
    LEFT JOIN stg_product_categories c ON s.category_id = c.category_id
),
int_product_sales_summary AS (
    SELECT li.product_id, li.product_name, li.sku, li.brand, li.subcategory_id, li.subcategory_name,
           li.category_id, li.category_name, li.product_is_active, pe.price_tier,
           count(DISTINCT li.order_id) AS orders_containing_product,
           CAST(sum(li.quantity) AS BIGINT) AS total_units_sold,
           CAST(sum(li.line_revenue) AS DECIMAL(20,2)) AS total_revenue,
           CAST(sum(li.line_revenue_after_discount) AS DECIMAL(37,6)) AS total_revenue_after_discount,
           max(o.order_date) AS last_sold_date
    FROM int_order_items_enriched li
    JOIN int_orders_enriched o ON li.order_id = o.order_id
    LEFT JOIN int_products_enriched pe ON li.product_id = pe.product_id
    WHERE o.order_status = 'completed'
    GROUP BY li.product_id, li.product_name, li.sku, li.brand, li.subcategory_id, li.subcategory_name,
             li.category_id, li.category_name, li.product_is_active, pe.price_tier
),
stg_product_reviews AS (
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
),
agg_product_performance AS (
    SELECT s.*, coalesce(r.total_reviews, 0) AS total_reviews, r.avg_rating,
           coalesce(r.positive_review_rate, 0.0) AS positive_review_rate,
           CAST(rank() OVER (ORDER BY s.total_revenue DESC NULLS FIRST) AS INTEGER) AS revenue_rank,
           CAST(rank() OVER (ORDER BY s.total_units_sold DESC NULLS FIRST) AS INTEGER) AS volume_rank,
           CAST(rank() OVER (ORDER BY coalesce(r.avg_rating, 0) DESC NULLS FIRST) AS INTEGER) AS rating_rank,
           CAST(rank() OVER (PARTITION BY s.category_id ORDER BY s.total_revenue DESC NULLS FIRST) AS INTEGER)
               AS revenue_rank_in_category,
           CASE WHEN sum(s.total_revenue) OVER () = 0 THEN 0.0
                ELSE CAST(s.total_revenue AS DOUBLE) / CAST(sum(s.total_revenue) OVER () AS DOUBLE) END
               AS pct_of_total_revenue
    FROM int_product_sales_summary s LEFT JOIN int_product_reviews_summary r ON s.product_id = r.product_id
)
SELECT * FROM agg_product_performance
ORDER BY revenue_rank
