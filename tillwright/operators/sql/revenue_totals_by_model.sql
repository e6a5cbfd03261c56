-- revenue_totals_by_model: what the model returns, stated in plain SQL over the raw source tables (DuckDB).
WITH stg_orders AS (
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
order_totals AS (
    SELECT order_id, sum(line_revenue) AS order_revenue,
           sum(line_revenue_after_discount) AS order_revenue_after_discount,
           count(*) AS item_count, sum(quantity) AS total_quantity
    FROM int_order_items_enriched GROUP BY order_id
),
int_customer_order_summary AS (
    SELECT o.customer_id,
           count(DISTINCT o.order_id) AS total_orders,
           min(o.order_date) AS first_order_date, max(o.order_date) AS last_order_date,
           CAST(date_diff('day', min(o.order_date), max(o.order_date)) AS INTEGER) AS customer_tenure_days,
           CAST(sum(t.order_revenue) AS DECIMAL(20,2)) AS lifetime_revenue,
           CAST(sum(t.order_revenue_after_discount) AS DECIMAL(37,6)) AS lifetime_revenue_after_discount,
           CAST(sum(t.order_revenue) AS DOUBLE) / count(t.order_revenue) AS avg_order_value,
           CAST(sum(t.item_count) AS BIGINT) AS total_items_purchased,
           count(DISTINCT CASE WHEN o.is_returned THEN o.order_id END) AS returned_order_count,
           CASE WHEN count(DISTINCT o.order_id) = 0 THEN 0.0
                ELSE count(DISTINCT CASE WHEN o.is_returned THEN o.order_id END) / count(DISTINCT o.order_id) END
               AS return_rate
    FROM int_orders_enriched o LEFT JOIN order_totals t ON o.order_id = t.order_id
    WHERE o.order_status NOT IN ('pending', 'cancelled')
    GROUP BY o.customer_id
),
int_daily_revenue AS (
    SELECT o.order_date, o.order_month,
           count(DISTINCT o.order_id) AS order_count, count(DISTINCT o.customer_id) AS unique_customers,
           CAST(sum(t.order_revenue) AS DECIMAL(20,2)) AS daily_revenue,
           CAST(sum(t.order_revenue_after_discount) AS DECIMAL(37,6)) AS daily_revenue_after_discount,
           CAST(sum(o.total_amount) AS DECIMAL(20,2)) AS daily_total_billed,
           CASE WHEN sum(t.order_revenue) = 0 THEN 0.0
                ELSE CAST(sum(t.order_revenue_after_discount) AS DOUBLE) / CAST(sum(t.order_revenue) AS DOUBLE) END
               AS avg_discount_factor,
           count(DISTINCT o.shipping_state) AS distinct_states
    FROM int_orders_enriched o LEFT JOIN order_totals t ON o.order_id = t.order_id
    WHERE o.order_status = 'completed'
    GROUP BY o.order_date, o.order_month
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
fct_orders AS (
    SELECT o.order_id, o.customer_id, o.order_date, o.order_month, o.order_year, o.order_status,
           o.shipping_method, o.shipping_address, o.shipping_city, o.shipping_state, o.shipping_zip,
           o.subtotal, o.tax_amount, o.shipping_cost, o.total_amount,
           CAST(coalesce(t.order_revenue, 0) AS DECIMAL(20,2)) AS order_revenue,
           CAST(coalesce(t.order_revenue_after_discount, 0) AS DECIMAL(37,6)) AS order_revenue_after_discount,
           CAST(coalesce(t.item_count, 0) AS BIGINT) AS line_item_count,
           CAST(coalesce(t.total_quantity, 0) AS BIGINT) AS total_quantity,
           o.is_returned, o.is_cancelled, o.is_completed
    FROM int_orders_enriched o LEFT JOIN order_totals t ON o.order_id = t.order_id
),
model_totals AS (
    SELECT 'int_customer_order_summary' AS model,
           CAST(coalesce(sum(lifetime_revenue), 0) AS DECIMAL(20,2)) AS revenue_total FROM int_customer_order_summary
    UNION ALL SELECT 'int_daily_revenue', CAST(coalesce(sum(daily_revenue), 0) AS DECIMAL(20,2)) FROM int_daily_revenue
    UNION ALL SELECT 'int_product_sales_summary', CAST(coalesce(sum(total_revenue), 0) AS DECIMAL(20,2))
              FROM int_product_sales_summary
    UNION ALL SELECT 'fct_orders', CAST(coalesce(sum(order_revenue), 0) AS DECIMAL(20,2)) FROM fct_orders
              WHERE is_completed
),
revenue_totals_by_model AS (
    SELECT model, revenue_total,
           CAST(revenue_total - (SELECT revenue_total FROM model_totals WHERE model = 'int_daily_revenue')
                AS DECIMAL(20,2)) AS gap_to_daily
    FROM model_totals
)
SELECT * FROM revenue_totals_by_model
