-- replicated_source_snapshot: what the model returns, stated in plain SQL over the raw source tables (DuckDB).
WITH versions_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY _fivetran_synced DESC, ctid_fivetran_id DESC) AS version_rank
    FROM ret_orders WHERE id IS NOT NULL
),
replicated_source_snapshot AS (
    SELECT ctid_fivetran_id, id, customer_id, order_date, status, shipping_method, shipping_address, shipping_city,
           shipping_state, shipping_zip, subtotal, tax_amount, shipping_cost, total_amount, created_at, updated_at,
           _fivetran_deleted, _fivetran_synced, warehouse_id, demo_batch_id
    FROM versions_ranked
    WHERE version_rank = 1 AND (_fivetran_deleted IS NULL OR NOT _fivetran_deleted)
)
SELECT * FROM replicated_source_snapshot
