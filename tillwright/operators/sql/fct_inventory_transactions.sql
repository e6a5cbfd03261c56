-- fct_inventory_transactions: what the model returns, stated in plain SQL over the raw source tables (DuckDB).
WITH stg_inventory_transactions AS (
    SELECT id AS transaction_id, product_id, warehouse_id, lower(transaction_type) AS transaction_type,
           quantity, reference_id, notes, created_at, _fivetran_deleted AS is_deleted, _fivetran_synced AS fivetran_synced_at
    FROM ret_inventory_transactions WHERE (_fivetran_deleted IS NULL OR NOT _fivetran_deleted)
),
stg_products AS (
    SELECT id AS product_id, sku, name AS product_name, description AS product_description, subcategory_id,
           brand_name AS brand, unit_price, weight_lbs, is_active, created_at, updated_at, _fivetran_deleted AS is_deleted, _fivetran_synced AS fivetran_synced_at
    FROM ret_products WHERE (_fivetran_deleted IS NULL OR NOT _fivetran_deleted)
),
stg_warehouses AS (
    SELECT id AS warehouse_id, name AS warehouse_name, address, city, upper(state) AS state, zip, capacity_sqft,
           is_active, created_at, _fivetran_deleted AS is_deleted, _fivetran_synced AS fivetran_synced_at
    FROM ret_warehouses WHERE (_fivetran_deleted IS NULL OR NOT _fivetran_deleted)
),
fct_inventory_transactions AS (
    SELECT x.transaction_id, x.product_id, x.warehouse_id, x.transaction_type, x.quantity, x.reference_id, x.notes,
           x.created_at AS transaction_date, p.product_name, p.sku, p.brand, w.warehouse_name,
           w.city AS warehouse_city, w.state AS warehouse_state,
           CASE WHEN x.transaction_type IN ('receipt', 'return', 'adjustment_in') THEN x.quantity ELSE 0 END
               AS quantity_in,
           CASE WHEN x.transaction_type IN ('sale', 'adjustment_out', 'transfer_out') THEN x.quantity ELSE 0 END
               AS quantity_out
    FROM stg_inventory_transactions x
    LEFT JOIN stg_products p ON x.product_id = p.product_id
    LEFT JOIN stg_warehouses w ON x.warehouse_id = w.warehouse_id
)
SELECT * FROM fct_inventory_transactions
