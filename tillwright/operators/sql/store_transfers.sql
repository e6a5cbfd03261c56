-- Every surplus unit meets the missing unit of the same number; a move is the overlap of two runs of unit numbers.
WITH shipments AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY _fivetran_synced DESC, ctid_fivetran_id DESC) AS _version FROM ret_shipments
    ) WHERE _version = 1 AND _fivetran_deleted IS NOT TRUE
),
lines AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY _fivetran_synced DESC, ctid_fivetran_id DESC) AS _version FROM ret_shipment_lines
    ) WHERE _version = 1 AND _fivetran_deleted IS NOT TRUE
),
inventory AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY _fivetran_synced DESC, ctid_fivetran_id DESC) AS _version FROM ret_inventory
    ) WHERE _version = 1 AND _fivetran_deleted IS NOT TRUE
),
plan AS (
    SELECT s.destination_warehouse_id AS warehouse_id, l.product_id, coalesce(sum(l.quantity), 0) AS expected
    FROM lines l JOIN shipments s ON l.shipment_id = s.id
    WHERE lower(trim(s.status)) = 'delivered' AND s.destination_warehouse_id IS NOT NULL AND l.product_id IS NOT NULL
    GROUP BY ALL
),
stock AS (
    SELECT warehouse_id, product_id, coalesce(sum(quantity_on_hand), 0) AS units FROM inventory GROUP BY ALL
),
gaps AS (
    SELECT warehouse_id, product_id, coalesce(units, 0) - expected AS gap FROM plan LEFT JOIN stock USING (warehouse_id, product_id)
),
runs AS (
    SELECT warehouse_id, product_id, gap > 0 AS gives, abs(gap) AS units,
           sum(abs(gap)) OVER (PARTITION BY product_id, gap > 0 ORDER BY warehouse_id) AS last_unit
    FROM gaps WHERE gap <> 0
)
SELECT g.product_id, g.warehouse_id AS from_warehouse_id, r.warehouse_id AS to_warehouse_id,
       CAST(least(g.last_unit, r.last_unit) - greatest(g.last_unit - g.units, r.last_unit - r.units) AS BIGINT) AS quantity
FROM runs g JOIN runs r ON g.product_id = r.product_id AND g.gives AND NOT r.gives
WHERE least(g.last_unit, r.last_unit) > greatest(g.last_unit - g.units, r.last_unit - r.units)
