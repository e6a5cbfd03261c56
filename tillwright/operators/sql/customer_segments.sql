-- customer_segments: what the model returns, stated in plain SQL over the raw source tables (DuckDB).
WITH store_orders AS (
    SELECT id AS order_id, customer_id, warehouse_id, order_date, total_amount FROM ret_orders
    WHERE (_fivetran_deleted IS NULL OR NOT _fivetran_deleted) AND lower(status) IS NOT NULL AND lower(status) NOT IN ('pending', 'cancelled')
      AND warehouse_id IS NOT NULL
),
windowed_orders AS (
    SELECT * FROM store_orders
    WHERE order_date > (SELECT max(order_date) FROM store_orders) - INTERVAL 180 DAY
      AND order_date <= (SELECT max(order_date) FROM store_orders)
),
customer_store_activity AS (
    SELECT customer_id, warehouse_id, count(*) AS transaction_count,
           CAST(sum(total_amount) AS DOUBLE) / count(total_amount) AS avg_transaction_value,
           max(total_amount) AS max_transaction_value
    FROM windowed_orders GROUP BY customer_id, warehouse_id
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
customer_store_category_activity AS (
    SELECT w.customer_id, w.warehouse_id, li.category_id, li.category_name,
           count(DISTINCT w.order_id) AS category_transaction_count
    FROM windowed_orders w JOIN int_order_items_enriched li ON w.order_id = li.order_id
    WHERE li.category_id IS NOT NULL
    GROUP BY w.customer_id, w.warehouse_id, li.category_id, li.category_name
),
segment_rows AS (
    SELECT customer_id, warehouse_id, 'VIP' AS segment_name, transaction_count, avg_transaction_value,
           max_transaction_value, CAST(NULL AS VARCHAR) AS category, CAST(NULL AS BIGINT) AS category_transaction_count
    FROM customer_store_activity WHERE avg_transaction_value > 100 AND transaction_count >= 3
    UNION ALL
    SELECT customer_id, warehouse_id, 'Big spender', transaction_count, avg_transaction_value, max_transaction_value,
           NULL, NULL
    FROM customer_store_activity WHERE max_transaction_value > 300
    UNION ALL
    SELECT a.customer_id, a.warehouse_id, 'Category-loyal', a.transaction_count, a.avg_transaction_value,
           a.max_transaction_value, k.category_name, k.category_transaction_count
    FROM customer_store_category_activity k
    JOIN customer_store_activity a ON k.customer_id IS NOT DISTINCT FROM a.customer_id
         AND k.warehouse_id IS NOT DISTINCT FROM a.warehouse_id
    WHERE k.category_transaction_count >= 10
),
stg_warehouses AS (
    SELECT id AS warehouse_id, name AS warehouse_name, address, city, upper(state) AS state, zip, capacity_sqft,
           is_active, created_at, _fivetran_deleted AS is_deleted, _fivetran_synced AS fivetran_synced_at
    FROM ret_warehouses WHERE (_fivetran_deleted IS NULL OR NOT _fivetran_deleted)
),
customer_segments AS (
    SELECT r.customer_id, r.warehouse_id, w.warehouse_name AS store_name, r.segment_name, r.transaction_count,
           r.avg_transaction_value, r.max_transaction_value, r.category, r.category_transaction_count
    FROM segment_rows r LEFT JOIN stg_warehouses w ON r.warehouse_id = w.warehouse_id
)
SELECT * FROM customer_segments
