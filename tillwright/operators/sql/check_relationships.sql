-- check_relationships: what the model returns, stated in plain SQL over the raw source tables (DuckDB).
WITH stg_order_items AS (
    SELECT id AS order_item_id, order_id, product_id, quantity, unit_price, discount_pct, line_total,
           created_at, _fivetran_deleted AS is_deleted, _fivetran_synced AS fivetran_synced_at
    FROM ret_order_items WHERE (_fivetran_deleted IS NULL OR NOT _fivetran_deleted)
),
stg_orders AS (
    SELECT id AS order_id, customer_id, order_date, lower(status) AS order_status, shipping_method,
           shipping_address, shipping_city, upper(shipping_state) AS shipping_state, shipping_zip,
           subtotal, tax_amount, shipping_cost, total_amount, created_at, updated_at, _fivetran_deleted AS is_deleted, _fivetran_synced AS fivetran_synced_at
    FROM ret_orders WHERE (_fivetran_deleted IS NULL OR NOT _fivetran_deleted)
),
check_relationships AS (
    SELECT oi.order_item_id, oi.order_id FROM stg_order_items oi
    WHERE oi.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_orders o WHERE o.order_id = oi.order_id)
)
SELECT * FROM check_relationships
