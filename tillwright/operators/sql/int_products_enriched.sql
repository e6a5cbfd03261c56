-- int_products_enriched: what the model returns, stated in plain SQL over the raw source tables (DuckDB).
WITH stg_products AS (
    SELECT id AS product_id, sku, name AS product_name, description AS product_description, subcategory_id,
           brand_name AS brand, unit_price, weight_lbs, is_active, created_at, updated_at, _fivetran_deleted AS is_deleted, _fivetran_synced AS fivetran_synced_at
    FROM ret_products WHERE (_fivetran_deleted IS NULL OR NOT _fivetran_deleted)
),
stg_product_subcategories AS (
    SELECT id AS subcategory_id, category_id, name AS subcategory_name, description AS subcategory_description,
           created_at, updated_at, _fivetran_deleted AS is_deleted, _fivetran_synced AS fivetran_synced_at
    FROM ret_product_subcategories WHERE (_fivetran_deleted IS NULL OR NOT _fivetran_deleted)
),
stg_product_categories AS (
    SELECT id AS category_id, name AS category_name, description AS category_description, created_at,
           updated_at, _fivetran_deleted AS is_deleted, _fivetran_synced AS fivetran_synced_at
    FROM ret_product_categories WHERE (_fivetran_deleted IS NULL OR NOT _fivetran_deleted)
),
int_products_enriched AS (
    SELECT p.product_id, p.sku, p.product_name, p.product_description, p.brand, p.unit_price, p.weight_lbs,
           p.is_active, s.subcategory_id, s.subcategory_name, c.category_id, c.category_name,
           CASE WHEN p.unit_price >= 100 THEN 'premium' WHEN p.unit_price >= 50 THEN 'mid-range'
                ELSE 'budget' END AS price_tier
    FROM stg_products p
    LEFT JOIN stg_product_subcategories s ON p.subcategory_id = s.subcategory_id
    LEFT JOIN stg_product_categories c ON s.category_id = c.category_id
)
SELECT * FROM int_products_enriched
