-- stg_customers: what the model returns, stated in plain SQL over the raw source tables (DuckDB).
WITH stg_customers AS (
    SELECT id AS customer_id, first_name, last_name, first_name || ' ' || last_name AS full_name,
           lower(email) AS email, phone, address, city, upper(state) AS state, zip, region,
           lower(customer_type) AS customer_type, created_at, updated_at, _fivetran_deleted AS is_deleted, _fivetran_synced AS fivetran_synced_at
    FROM ret_customers WHERE (_fivetran_deleted IS NULL OR NOT _fivetran_deleted)
)
SELECT * FROM stg_customers
