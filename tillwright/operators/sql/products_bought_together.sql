-- Pairs of products on the same orders, and how much more often than chance they meet.
WITH o AS (
    SELECT * FROM ret_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY _fivetran_synced DESC, ctid_fivetran_id DESC) = 1
), l AS (
    SELECT * FROM ret_order_items QUALIFY row_number() OVER (PARTITION BY id ORDER BY _fivetran_synced DESC, ctid_fivetran_id DESC) = 1
), p AS (
    SELECT * FROM ret_products QUALIFY row_number() OVER (PARTITION BY id ORDER BY _fivetran_synced DESC, ctid_fivetran_id DESC) = 1
), named AS (
    SELECT id, name FROM p WHERE _fivetran_deleted IS NOT TRUE
), baskets AS (
    SELECT DISTINCT o.id AS order_id, l.product_id
    FROM o JOIN l ON l.order_id = o.id
    WHERE o._fivetran_deleted IS NOT TRUE AND l._fivetran_deleted IS NOT TRUE
      AND lower(trim(o.status)) NOT IN ('pending', 'cancelled') AND l.product_id IS NOT NULL
), sold AS (
    SELECT product_id, count(*) AS orders FROM baskets GROUP BY ALL
), pairs AS (
    SELECT a.product_id AS product_id_a, b.product_id AS product_id_b, count(*) AS orders_together
    FROM baskets AS a JOIN baskets AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL
)
SELECT product_id_a, product_id_b, na.name AS product_name_a, nb.name AS product_name_b,
       orders_together, sa.orders AS orders_a, sb.orders AS orders_b,
       orders_together * (SELECT count(DISTINCT order_id) FROM baskets)::DOUBLE / (sa.orders::DOUBLE * sb.orders) AS lift
FROM pairs
JOIN sold AS sa ON sa.product_id = product_id_a
JOIN sold AS sb ON sb.product_id = product_id_b
LEFT JOIN named AS na ON na.id = product_id_a
LEFT JOIN named AS nb ON nb.id = product_id_b
