-- Returns that no sale supports: each table in its current state, one row per flagged return.
WITH r AS (
    SELECT * FROM ret_returns QUALIFY row_number() OVER (PARTITION BY id ORDER BY _fivetran_synced DESC, ctid_fivetran_id DESC) = 1
), l AS (
    SELECT * FROM ret_order_items QUALIFY row_number() OVER (PARTITION BY id ORDER BY _fivetran_synced DESC, ctid_fivetran_id DESC) = 1
), o AS (
    SELECT * FROM ret_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY _fivetran_synced DESC, ctid_fivetran_id DESC) = 1
), returned AS (
    SELECT * FROM r WHERE _fivetran_deleted IS NOT TRUE
), audited AS (
    SELECT returned.id AS return_id, returned.order_item_id, returned.product_id, returned.quantity,
           line.quantity AS sold_quantity,
           CASE WHEN line.id IS NOT NULL THEN (
               SELECT sum(coalesce(other.quantity, 0)) FROM returned AS other WHERE other.order_item_id = returned.order_item_id
           ) END::BIGINT AS returned_quantity,
           line.id IS NULL AS is_unknown_line,
           coalesce(returned.product_id <> line.product_id, false) AS is_wrong_product,
           coalesce(returned.return_date < placed.order_date::DATE, false) AS is_before_sale
    FROM returned
    LEFT JOIN (SELECT * FROM l WHERE _fivetran_deleted IS NOT TRUE) AS line ON line.id = returned.order_item_id
    LEFT JOIN (SELECT * FROM o WHERE _fivetran_deleted IS NOT TRUE) AS placed ON placed.id = line.order_id
)
SELECT *, coalesce(returned_quantity > sold_quantity, false) AS is_over_returned
FROM audited
WHERE is_unknown_line OR is_wrong_product OR is_before_sale OR coalesce(returned_quantity > sold_quantity, false)
