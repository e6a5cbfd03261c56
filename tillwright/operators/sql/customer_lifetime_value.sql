-- customer_lifetime_value: what the model returns, stated in plain SQL over the raw source tables (DuckDB).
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
stg_tickets AS (
    SELECT id AS ticket_id, customer_id, order_id, lower(issue_type) AS issue_type, lower(priority) AS priority,
           lower(status) AS ticket_status, description AS ticket_description, created_at, resolved_at,
           CAST(date_diff('hour', date_trunc('hour', created_at), date_trunc('hour', resolved_at)) AS BIGINT)
               AS resolution_hours,
           _fivetran_deleted AS is_deleted, _fivetran_synced AS fivetran_synced_at
    FROM ret_tickets WHERE (_fivetran_deleted IS NULL OR NOT _fivetran_deleted)
),
issue_counts AS (
    SELECT customer_id, issue_type,
           row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, issue_type ASC) AS issue_rank
    FROM stg_tickets WHERE issue_type IS NOT NULL GROUP BY customer_id, issue_type
),
int_customer_support_summary AS (
    SELECT t.customer_id, count(*) AS total_tickets,
           count(*) FILTER (WHERE ticket_status = 'open') AS open_tickets,
           count(*) FILTER (WHERE ticket_status = 'resolved') AS resolved_tickets,
           count(*) FILTER (WHERE ticket_status = 'closed') AS closed_tickets,
           count(*) FILTER (WHERE priority = 'high') AS high_priority_tickets,
           CAST(sum(resolution_hours) AS DOUBLE) / count(resolution_hours) AS avg_resolution_hours,
           min(created_at) AS first_ticket_date, max(created_at) AS last_ticket_date,
           any_value(i.issue_type) AS most_common_issue_type
    FROM stg_tickets t
    LEFT JOIN issue_counts i ON t.customer_id IS NOT DISTINCT FROM i.customer_id AND i.issue_rank = 1
    GROUP BY t.customer_id
),
dim_customers AS (
    SELECT c.customer_id, c.full_name, c.first_name, c.last_name, c.email, c.phone, c.address, c.city, c.state,
           c.zip, c.region, c.customer_type, c.created_at AS signup_date,
           coalesce(o.total_orders, 0) AS total_orders, o.first_order_date, o.last_order_date,
           CAST(coalesce(o.customer_tenure_days, 0) AS INTEGER) AS customer_tenure_days,
           CAST(coalesce(o.lifetime_revenue, 0) AS DECIMAL(20,2)) AS lifetime_revenue,
           coalesce(o.avg_order_value, 0.0) AS avg_order_value,
           coalesce(o.total_items_purchased, 0) AS total_items_purchased,
           coalesce(o.returned_order_count, 0) AS returned_order_count,
           coalesce(o.return_rate, 0.0) AS return_rate,
           coalesce(s.total_tickets, 0) AS total_support_tickets,
           coalesce(s.open_tickets, 0) AS open_tickets,
           coalesce(s.resolved_tickets, 0) AS resolved_tickets,
           s.avg_resolution_hours, s.most_common_issue_type,
           CASE WHEN coalesce(o.lifetime_revenue, 0) >= 500 THEN 'platinum'
                WHEN coalesce(o.lifetime_revenue, 0) >= 200 THEN 'gold'
                WHEN coalesce(o.lifetime_revenue, 0) >= 50 THEN 'silver' ELSE 'bronze' END AS customer_tier,
           coalesce(o.total_orders, 0) > 0 AS has_ever_ordered,
           coalesce(date_diff('day', o.last_order_date, TIMESTAMP '2026-04-30 00:00:00') <= 365, false) AS is_active
    FROM stg_customers c
    LEFT JOIN int_customer_order_summary o ON c.customer_id = o.customer_id
    LEFT JOIN int_customer_support_summary s ON c.customer_id = s.customer_id
),
customer_lifetime_value_rates AS (
    SELECT *, CAST(total_orders AS DOUBLE) / greatest(customer_tenure_days, 1) / 30.0 AS orders_per_month FROM dim_customers WHERE has_ever_ordered
),
customer_lifetime_value AS (
    SELECT customer_id, full_name, email, state, region, customer_type, customer_tier, is_active, total_orders,
           first_order_date, last_order_date, customer_tenure_days, lifetime_revenue, avg_order_value,
           orders_per_month,
           sign(avg_order_value * orders_per_month * 12) * floor(abs(avg_order_value * orders_per_month * 12) * 100 + 0.5)
               / 100 AS projected_12mo_revenue,
           total_support_tickets, open_tickets, avg_resolution_hours, return_rate
    FROM customer_lifetime_value_rates
)
SELECT * FROM customer_lifetime_value
ORDER BY lifetime_revenue DESC NULLS FIRST
