-- orders_with_ticket_context: what the model returns, stated in plain SQL over the raw source tables (DuckDB).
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
stg_tickets AS (
    SELECT id AS ticket_id, customer_id, order_id, lower(issue_type) AS issue_type, lower(priority) AS priority,
           lower(status) AS ticket_status, description AS ticket_description, created_at, resolved_at,
           CAST(date_diff('hour', date_trunc('hour', created_at), date_trunc('hour', resolved_at)) AS BIGINT)
               AS resolution_hours,
           _fivetran_deleted AS is_deleted, _fivetran_synced AS fivetran_synced_at
    FROM ret_tickets WHERE (_fivetran_deleted IS NULL OR NOT _fivetran_deleted)
),
ticket_rollup AS (
    SELECT order_id, count(*) AS ticket_count, bool_or(coalesce(ticket_status = 'open', false)) AS has_open_ticket_flag,
           arg_max(ticket_status, (created_at, ticket_id, ticket_status)) AS last_ticket_status
    FROM stg_tickets WHERE order_id IS NOT NULL GROUP BY order_id
),
orders_with_ticket_context AS (
    SELECT o.*, coalesce(t.ticket_count, 0) AS ticket_count, coalesce(t.has_open_ticket_flag, false) AS has_open_ticket_flag,
           t.last_ticket_status
    FROM int_orders_enriched o LEFT JOIN ticket_rollup t ON o.order_id = t.order_id
)
SELECT * FROM orders_with_ticket_context
