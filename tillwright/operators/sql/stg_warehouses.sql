-- stg_warehouses: what the model returns, stated in plain SQL over the raw source tables (DuckDB).
WITH stg_warehouses AS (
    SELECT id AS warehouse_id, name AS warehouse_name, address, city, upper(state) AS state, zip, capacity_sqft,
           is_active, created_at, _fivetran_deleted AS is_deleted, _fivetran_synced AS fivetran_synced_at
    FROM ret_warehouses WHERE (_fivetran_deleted IS NULL OR NOT _fivetran_deleted)
)
SELECT * FROM stg_warehouses
