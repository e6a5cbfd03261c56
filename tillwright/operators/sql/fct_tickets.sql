-- fct_tickets: what the model returns, stated in plain SQL over the raw source tables (DuckDB).
WITH stg_tickets AS (
    SELECT id AS ticket_id, customer_id, order_id, lower(issue_type) AS issue_type, lower(priority) AS priority,
           lower(status) AS ticket_status, description AS ticket_description, created_at, resolved_at,
           CAST(date_diff('hour', date_trunc('hour', created_at), date_trunc('hour', resolved_at)) AS BIGINT)
               AS resolution_hours,
           _fivetran_deleted AS is_deleted, _fivetran_synced AS fivetran_synced_at
    FROM ret_tickets WHERE (_fivetran_deleted IS NULL OR NOT _fivetran_deleted)
),
stg_customers AS (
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
fct_tickets AS (
    SELECT t.ticket_id, t.customer_id, t.order_id, t.issue_type, t.priority, t.ticket_status, t.ticket_description,
           t.created_at AS ticket_created_at, t.resolved_at, t.resolution_hours, c.full_name AS customer_name,
           c.customer_type, c.region, c.state, o.order_date, o.order_status, o.total_amount AS order_total_amount,
           t.resolved_at IS NOT NULL AS is_resolved, coalesce(t.priority = 'high', false) AS is_high_priority
    FROM stg_tickets t
    LEFT JOIN stg_customers c ON t.customer_id = c.customer_id
    LEFT JOIN stg_orders o ON t.order_id = o.order_id
)
SELECT * FROM fct_tickets
