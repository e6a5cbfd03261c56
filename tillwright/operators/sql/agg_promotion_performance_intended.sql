-- agg_promotion_performance_intended: what the model returns, stated in plain SQL over the raw source tables (DuckDB).
WITH stg_promotions AS (
    SELECT id AS promotion_id, name AS promotion_name, description AS promotion_description,
           lower(discount_type) AS discount_type, discount_value, min_order_amount, applicable_category_id,
           start_date, end_date, is_active, created_at, _fivetran_deleted AS is_deleted, _fivetran_synced AS fivetran_synced_at
    FROM ret_promotions WHERE (_fivetran_deleted IS NULL OR NOT _fivetran_deleted)
),
promotions_once AS (
    SELECT DISTINCT promotion_id, applicable_category_id, start_date, end_date FROM stg_promotions
),
stg_order_items AS (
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
promo_lines AS (
    SELECT li.*, CAST(o.order_date AS DATE) AS order_day
    FROM int_order_items_enriched li JOIN int_orders_enriched o ON li.order_id = o.order_id
    WHERE o.order_status = 'completed'
),
promo_matches AS (
    SELECT q.promotion_id, q.applicable_category_id, q.start_date, q.end_date,
           count(DISTINCT l.order_id) AS orders_in_promo_window,
           count(DISTINCT l.order_item_id) AS line_items_in_promo_window,
           CAST(sum(l.line_revenue) AS DECIMAL(20,2)) AS gross_revenue_in_window,
           CAST(sum(l.line_revenue_after_discount) AS DECIMAL(37,6)) AS net_revenue_in_window,
           CAST(sum(l.quantity) AS BIGINT) AS units_sold_in_window
    FROM promotions_once q
    JOIN promo_lines l ON l.category_id = q.applicable_category_id
         AND l.order_day BETWEEN q.start_date AND q.end_date
    GROUP BY ALL
),
agg_promotion_performance_intended AS (
    SELECT p.promotion_id, p.promotion_name, p.discount_type, p.discount_value, p.min_order_amount, p.applicable_category_id, p.start_date, p.end_date, p.is_active,
           coalesce(m.orders_in_promo_window, 0) AS orders_in_promo_window,
           coalesce(m.line_items_in_promo_window, 0) AS line_items_in_promo_window,
           m.gross_revenue_in_window, m.net_revenue_in_window, m.units_sold_in_window
    FROM stg_promotions p
    LEFT JOIN promo_matches m ON p.promotion_id IS NOT DISTINCT FROM m.promotion_id
         AND p.applicable_category_id IS NOT DISTINCT FROM m.applicable_category_id
         AND p.start_date IS NOT DISTINCT FROM m.start_date AND p.end_date IS NOT DISTINCT FROM m.end_date
)
SELECT * FROM agg_promotion_performance_intended
ORDER BY start_date DESC NULLS FIRST
