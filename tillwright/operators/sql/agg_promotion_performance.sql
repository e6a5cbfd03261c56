-- agg_promotion_performance: what the model returns, stated in plain SQL over the raw source tables (DuckDB).
WITH stg_promotions AS (
    SELECT id AS promotion_id, name AS promotion_name, description AS promotion_description,
           lower(discount_type) AS discount_type, discount_value, min_order_amount, applicable_category_id,
           start_date, end_date, is_active, created_at, _fivetran_deleted AS is_deleted, _fivetran_synced AS fivetran_synced_at
    FROM ret_promotions WHERE (_fivetran_deleted IS NULL OR NOT _fivetran_deleted)
),
stg_order_items AS (
    SELECT id AS order_item_id, order_id, product_id, quantity, unit_price, discount_pct, line_total,
           created_at, _fivetran_deleted AS is_deleted, _fivetran_synced AS fivetran_synced_at
    FROM ret_order_items WHERE (_fivetran_deleted IS NULL OR NOT _fivetran_deleted)
),
stg_products AS (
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
int_order_items_enriched AS (
    SELECT oi.order_item_id, oi.order_id, oi.product_id, oi.quantity, oi.unit_price, oi.discount_pct,
           oi.line_total AS line_revenue,
           CAST(oi.line_total * (100 - coalesce(oi.discount_pct, 0)) * 0.01 AS DECIMAL(27,6))
               AS line_revenue_after_discount,
           p.sku, p.product_name, p.brand, p.unit_price AS product_unit_price, p.is_active AS product_is_active,
           s.subcategory_id, s.subcategory_name, c.category_id, c.category_name
    FROM stg_order_items oi
    LEFT JOIN stg_products p ON oi.product_id = p.product_id
    LEFT JOIN stg_product_subcategories s ON p.subcategory_id = s.subcategory_id
    LEFT JOIN stg_product_categories c ON s.category_id = c.category_id
),
agg_promotion_performance AS (
    SELECT p.promotion_id, p.promotion_name, p.discount_type, p.discount_value, p.min_order_amount, p.applicable_category_id, p.start_date, p.end_date, p.is_active,
           count(DISTINCT li.order_id) AS orders_in_promo_window,
           count(DISTINCT li.order_item_id) AS line_items_in_promo_window,
           CAST(sum(li.line_revenue) AS DECIMAL(20,2)) AS gross_revenue_in_window,
           CAST(sum(li.line_revenue_after_discount) AS DECIMAL(37,6)) AS net_revenue_in_window,
           CAST(sum(li.quantity) AS BIGINT) AS units_sold_in_window
    FROM stg_promotions p
    LEFT JOIN int_order_items_enriched li ON li.category_id = p.applicable_category_id
    GROUP BY ALL
)
SELECT * FROM agg_promotion_performance
ORDER BY start_date DESC NULLS FIRST
