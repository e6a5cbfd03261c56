-- stg_inventory_transactions: what the model returns, stated in plain SQL over the raw source tables (DuckDB).
WITH stg_inventory_transactions AS (
    SELECT id AS transaction_id, product_id, warehouse_id, lower(transaction_type) AS transaction_type,
           quantity, reference_id, notes, created_at, _fivetran_deleted AS is_deleted, _fivetran_synced AS fivetran_synced_at
    FROM ret_inventory_transactions WHERE (_fivetran_deleted IS NULL OR NOT _fivetran_deleted)
)
SELECT * FROM stg_inventory_transactions
