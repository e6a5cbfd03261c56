-- check_accepted_values: what the model returns, stated in plain SQL over the raw source tables (DuckDB).
WITH stg_orders AS (
    SELECT id AS order_id, customer_id, order_date, lower(status) AS order_status, shipping_method,
           shipping_address, shipping_city, upper(shipping_state) AS shipping_state, shipping_zip,
           subtotal, tax_amount, shipping_cost, total_amount, created_at, updated_at, _fivetran_deleted AS is_deleted, _fivetran_synced AS fivetran_synced_at
    FROM ret_orders WHERE (_fivetran_deleted IS NULL OR NOT _fivetran_deleted)
),
check_accepted_values AS (
    SELECT order_status AS value, count(*) AS row_count FROM stg_orders
    WHERE order_status IS NOT NULL
      AND order_status NOT IN ('completed', 'returned', 'pending', 'cancelled', 'processing', 'shipped', 'delivered')
    GROUP BY order_status
)
SELECT * FROM check_accepted_values
