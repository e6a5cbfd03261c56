-- int_inventory_status: what the model returns, stated in plain SQL over the raw source tables (DuckDB).
WITH stg_inventory AS (
    SELECT id AS inventory_id, product_id, warehouse_id, quantity_on_hand, reorder_point, reorder_quantity,
           last_restocked_at, updated_at, _fivetran_deleted AS is_deleted, _fivetran_synced AS fivetran_synced_at
    FROM ret_inventory WHERE (_fivetran_deleted IS NULL OR NOT _fivetran_deleted)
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
int_inventory_status AS (
    SELECT i.inventory_id, i.product_id, i.warehouse_id, i.quantity_on_hand, i.reorder_point, i.reorder_quantity,
           i.last_restocked_at, i.updated_at, p.product_name, p.sku, p.brand, w.warehouse_name,
           w.city AS warehouse_city, w.state AS warehouse_state, w.is_active AS warehouse_is_active,
           coalesce(i.quantity_on_hand <= i.reorder_point, false) AS needs_reorder,
           CAST(date_diff('day', i.last_restocked_at, TIMESTAMP '2026-04-30 00:00:00') AS INTEGER) AS days_since_restock
    FROM stg_inventory i
    LEFT JOIN stg_products p ON i.product_id = p.product_id
    LEFT JOIN stg_warehouses w ON i.warehouse_id = w.warehouse_id
)
SELECT * FROM int_inventory_status
