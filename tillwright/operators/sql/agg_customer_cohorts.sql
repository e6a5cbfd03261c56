-- agg_customer_cohorts: what the model returns, stated in plain SQL over the raw source tables (DuckDB).
WITH stg_customers AS (
    SELECT id AS customer_id, first_name, last_name, first_name || ' ' || last_name AS full_name,
           lower(email) AS email, phone, address, city, upper(state) AS state, zip, region,
           lower(customer_type) AS customer_type, created_at, updated_at, _fivetran_deleted AS is_deleted, _fivetran_synced AS fivetran_synced_at
    FROM ret_customers WHERE (_fivetran_deleted IS NULL OR NOT _fivetran_deleted)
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
int_customer_cohorts AS (
    SELECT c.customer_id, c.full_name, c.email, c.customer_type, c.state, c.region, c.created_at AS signup_date,
           s.first_order_date, s.last_order_date, s.total_orders, s.lifetime_revenue, s.avg_order_value,
           CAST(date_trunc('month', s.first_order_date) AS TIMESTAMP) AS cohort_month,
           CAST(date_diff('day', c.created_at, s.first_order_date) AS INTEGER) AS days_to_first_order,
           coalesce(date_diff('day', s.last_order_date, TIMESTAMP '2026-04-30 00:00:00') <= 365, false)
               AS is_active_customer
    FROM stg_customers c LEFT JOIN int_customer_order_summary s ON c.customer_id = s.customer_id
),
agg_customer_cohorts AS (
    SELECT cohort_month, customer_type, region,
           count(DISTINCT customer_id) AS cohort_size,
           count(DISTINCT CASE WHEN first_order_date IS NOT NULL THEN customer_id END) AS customers_with_orders,
           count(DISTINCT CASE WHEN is_active_customer THEN customer_id END) AS active_customers,
           CASE WHEN count(DISTINCT customer_id) = 0 THEN 0.0
                ELSE count(DISTINCT CASE WHEN first_order_date IS NOT NULL THEN customer_id END)
                     / count(DISTINCT customer_id) END AS purchase_conversion_rate,
           CASE WHEN count(DISTINCT CASE WHEN first_order_date IS NOT NULL THEN customer_id END) = 0 THEN 0.0
                ELSE count(DISTINCT CASE WHEN is_active_customer THEN customer_id END)
                     / count(DISTINCT CASE WHEN first_order_date IS NOT NULL THEN customer_id END) END AS retention_rate,
           CAST(sum(coalesce(lifetime_revenue, 0)) AS DECIMAL(20,2)) AS cohort_total_revenue,
           avg(CAST(coalesce(lifetime_revenue, 0) AS DOUBLE)) AS cohort_avg_revenue_per_customer,
           avg(coalesce(avg_order_value, 0.0)) AS cohort_avg_order_value,
           avg(CAST(coalesce(days_to_first_order, 0) AS DOUBLE)) AS avg_days_to_first_order
    FROM int_customer_cohorts WHERE cohort_month IS NOT NULL
    GROUP BY cohort_month, customer_type, region
)
SELECT * FROM agg_customer_cohorts
ORDER BY cohort_month, customer_type, region
