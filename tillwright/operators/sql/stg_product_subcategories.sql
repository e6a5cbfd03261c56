-- stg_product_subcategories: what the model returns, stated in plain SQL over the raw source tables (DuckDB).
WITH stg_product_subcategories AS (
    SELECT id AS subcategory_id, category_id, name AS subcategory_name, description AS subcategory_description,
           created_at, updated_at, _fivetran_deleted AS is_deleted, _fivetran_synced AS fivetran_synced_at
    FROM ret_product_subcategories WHERE (_fivetran_deleted IS NULL OR NOT _fivetran_deleted)
)
SELECT * FROM stg_product_subcategories
