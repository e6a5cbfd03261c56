-- customer_store_activity: what the model returns, stated in plain SQL over the raw source tables (DuckDB).
WITH store_orders AS (
    SELECT id AS order_id, customer_id, warehouse_id, order_date, total_amount FROM ret_orders
    WHERE (_fivetran_deleted IS NULL OR NOT _fivetran_deleted) AND lower(status) IS NOT NULL AND lower(status) NOT IN ('pending', 'cancelled')
      AND warehouse_id IS NOT NULL
),
windowed_orders AS (
    SELECT * FROM store_orders
    WHERE order_date > (SELECT max(order_date) FROM store_orders) - INTERVAL 180 DAY
      AND order_date <= (SELECT max(order_date) FROM store_orders)
),
customer_store_activity AS (
    SELECT customer_id, warehouse_id, count(*) AS transaction_count,
           CAST(sum(total_amount) AS DOUBLE) / count(total_amount) AS avg_transaction_value,
           max(total_amount) AS max_transaction_value
    FROM windowed_orders GROUP BY customer_id, warehouse_id
)
SELECT * FROM customer_store_activity
