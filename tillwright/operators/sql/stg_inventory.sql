-- stg_inventory: what the model returns, stated in plain SQL over the raw source tables (DuckDB).
WITH stg_inventory AS (
    SELECT id AS inventory_id, product_id, warehouse_id, quantity_on_hand, reorder_point, reorder_quantity,
           last_restocked_at, updated_at, _fivetran_deleted AS is_deleted, _fivetran_synced AS fivetran_synced_at
    FROM ret_inventory WHERE (_fivetran_deleted IS NULL OR NOT _fivetran_deleted)
)
SELECT * FROM stg_inventory
