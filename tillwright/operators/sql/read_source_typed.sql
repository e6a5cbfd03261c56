-- read_source_typed: what the model returns, stated in plain SQL over the raw source tables (DuckDB).
WITH read_source_typed AS (
    SELECT ctid_fivetran_id, id, customer_id, order_date, status, shipping_method, shipping_address, shipping_city,
           shipping_state, shipping_zip, subtotal, tax_amount, shipping_cost, total_amount, created_at, updated_at,
           _fivetran_deleted, _fivetran_synced, warehouse_id, demo_batch_id
    FROM ret_orders
)
SELECT * FROM read_source_typed
