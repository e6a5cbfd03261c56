-- profile_recency: what the model returns, stated in plain SQL over the raw source tables (DuckDB).
WITH stg_orders AS (
    SELECT id AS order_id, customer_id, order_date, lower(status) AS order_status, shipping_method,
           shipping_address, shipping_city, upper(shipping_state) AS shipping_state, shipping_zip,
           subtotal, tax_amount, shipping_cost, total_amount, created_at, updated_at, _fivetran_deleted AS is_deleted, _fivetran_synced AS fivetran_synced_at
    FROM ret_orders WHERE (_fivetran_deleted IS NULL OR NOT _fivetran_deleted)
),
profile_recency AS (
    SELECT max(order_date) AS latest_value,
           CAST(date_diff('day', max(order_date), TIMESTAMP '2026-04-30 00:00:00') AS INTEGER) AS days_since_latest,
           count(*) FILTER (WHERE order_date >= TIMESTAMP '2025-11-02 00:00:00'
                              AND order_date < TIMESTAMP '2026-05-01 00:00:00') AS rows_in_window,
           count(*) AS total_rows, count(*) FILTER (WHERE order_date IS NULL) AS null_rows
    FROM stg_orders
)
SELECT * FROM profile_recency
