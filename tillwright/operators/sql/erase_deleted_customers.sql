-- Filled personal values in the rows of customers whose latest version is tombstoned.
WITH gone AS (
    SELECT id FROM (
        SELECT id, _fivetran_deleted, row_number() OVER (PARTITION BY id ORDER BY _fivetran_synced DESC, ctid_fivetran_id DESC) AS version
        FROM ret_customers
    ) WHERE version = 1 AND _fivetran_deleted
)
SELECT 'ret_customers' AS table_name, 'first_name' AS column_name, count(first_name) AS values_erased FROM ret_customers WHERE id IN (SELECT id FROM gone)
UNION ALL
SELECT 'ret_customers' AS table_name, 'last_name' AS column_name, count(last_name) AS values_erased FROM ret_customers WHERE id IN (SELECT id FROM gone)
UNION ALL
SELECT 'ret_customers' AS table_name, 'email' AS column_name, count(email) AS values_erased FROM ret_customers WHERE id IN (SELECT id FROM gone)
UNION ALL
SELECT 'ret_customers' AS table_name, 'phone' AS column_name, count(phone) AS values_erased FROM ret_customers WHERE id IN (SELECT id FROM gone)
UNION ALL
SELECT 'ret_customers' AS table_name, 'address' AS column_name, count(address) AS values_erased FROM ret_customers WHERE id IN (SELECT id FROM gone)
UNION ALL
SELECT 'ret_customers' AS table_name, 'zip' AS column_name, count(zip) AS values_erased FROM ret_customers WHERE id IN (SELECT id FROM gone)
UNION ALL
SELECT 'ret_orders' AS table_name, 'shipping_address' AS column_name, count(shipping_address) AS values_erased FROM ret_orders WHERE customer_id IN (SELECT id FROM gone)
UNION ALL
SELECT 'ret_orders' AS table_name, 'shipping_zip' AS column_name, count(shipping_zip) AS values_erased FROM ret_orders WHERE customer_id IN (SELECT id FROM gone)
UNION ALL
SELECT 'ret_tickets' AS table_name, 'description' AS column_name, count(description) AS values_erased FROM ret_tickets WHERE customer_id IN (SELECT id FROM gone)
UNION ALL
SELECT 'ret_product_reviews' AS table_name, 'review_title' AS column_name, count(review_title) AS values_erased FROM ret_product_reviews WHERE customer_id IN (SELECT id FROM gone)
UNION ALL
SELECT 'ret_product_reviews' AS table_name, 'review_text' AS column_name, count(review_text) AS values_erased FROM ret_product_reviews WHERE customer_id IN (SELECT id FROM gone)
UNION ALL
SELECT 'ret_returns' AS table_name, 'notes' AS column_name, count(notes) AS values_erased FROM ret_returns WHERE customer_id IN (SELECT id FROM gone)
