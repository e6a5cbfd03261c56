-- Stock per product, store and day of movement: today's count less all that moved later.
WITH stock_rows AS (
    SELECT * FROM ret_inventory QUALIFY row_number() OVER (PARTITION BY id ORDER BY _fivetran_synced DESC, ctid_fivetran_id DESC) = 1
), movement_rows AS (
    SELECT * FROM ret_inventory_transactions QUALIFY row_number() OVER (PARTITION BY id ORDER BY _fivetran_synced DESC, ctid_fivetran_id DESC) = 1
), counted AS (
    SELECT product_id, warehouse_id, sum(quantity_on_hand) AS units
    FROM stock_rows WHERE _fivetran_deleted IS NOT TRUE GROUP BY ALL
), moved AS (
    SELECT product_id, warehouse_id, created_at::DATE AS movement_date, coalesce(quantity, 0) AS quantity
    FROM movement_rows
    WHERE _fivetran_deleted IS NOT TRUE AND product_id IS NOT NULL AND warehouse_id IS NOT NULL AND created_at IS NOT NULL
), days AS (
    SELECT product_id, warehouse_id, movement_date, sum(greatest(quantity, 0)) AS units_in, sum(greatest(-quantity, 0)) AS units_out
    FROM moved GROUP BY ALL
)
SELECT product_id, warehouse_id, movement_date,
       units - (SELECT sum(quantity) FROM moved AS m
                WHERE m.product_id = days.product_id AND m.warehouse_id = days.warehouse_id AND m.movement_date >= days.movement_date) AS opening_quantity,
       units_in, units_out,
       units - coalesce((SELECT sum(quantity) FROM moved AS m
                         WHERE m.product_id = days.product_id AND m.warehouse_id = days.warehouse_id AND m.movement_date > days.movement_date), 0) AS closing_quantity
FROM days LEFT JOIN counted USING (product_id, warehouse_id)
