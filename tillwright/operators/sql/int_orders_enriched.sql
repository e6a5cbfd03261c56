-- int_orders_enriched: what the model returns, stated in plain SQL over the raw source tables (DuckDB).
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
)
SELECT * FROM int_orders_enriched
