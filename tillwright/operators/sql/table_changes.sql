-- Both states in full, compared column by column.
WITH old AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY _fivetran_synced DESC, ctid_fivetran_id DESC) AS _version
        FROM ret_orders WHERE _fivetran_synced <= TIMESTAMPTZ '2026-02-01 00:00:00+00'
    ) WHERE _version = 1 AND _fivetran_deleted IS NOT TRUE
),
new AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY _fivetran_synced DESC, ctid_fivetran_id DESC) AS _version
        FROM ret_orders WHERE _fivetran_synced <= TIMESTAMPTZ '2026-06-01 00:00:00+00'
    ) WHERE _version = 1 AND _fivetran_deleted IS NOT TRUE
),
compared AS (
    SELECT coalesce(o.id, n.id) AS id, o.id IS NOT NULL AS had, n.id IS NOT NULL AS has, list_filter([
        CASE WHEN o.created_at IS DISTINCT FROM n.created_at THEN 'created_at' END,
        CASE WHEN o.customer_id IS DISTINCT FROM n.customer_id THEN 'customer_id' END,
        CASE WHEN o.demo_batch_id IS DISTINCT FROM n.demo_batch_id THEN 'demo_batch_id' END,
        CASE WHEN o.order_date IS DISTINCT FROM n.order_date THEN 'order_date' END,
        CASE WHEN o.shipping_address IS DISTINCT FROM n.shipping_address THEN 'shipping_address' END,
        CASE WHEN o.shipping_city IS DISTINCT FROM n.shipping_city THEN 'shipping_city' END,
        CASE WHEN o.shipping_cost IS DISTINCT FROM n.shipping_cost THEN 'shipping_cost' END,
        CASE WHEN o.shipping_method IS DISTINCT FROM n.shipping_method THEN 'shipping_method' END,
        CASE WHEN o.shipping_state IS DISTINCT FROM n.shipping_state THEN 'shipping_state' END,
        CASE WHEN o.shipping_zip IS DISTINCT FROM n.shipping_zip THEN 'shipping_zip' END,
        CASE WHEN o.status IS DISTINCT FROM n.status THEN 'status' END,
        CASE WHEN o.subtotal IS DISTINCT FROM n.subtotal THEN 'subtotal' END,
        CASE WHEN o.tax_amount IS DISTINCT FROM n.tax_amount THEN 'tax_amount' END,
        CASE WHEN o.total_amount IS DISTINCT FROM n.total_amount THEN 'total_amount' END,
        CASE WHEN o.updated_at IS DISTINCT FROM n.updated_at THEN 'updated_at' END,
        CASE WHEN o.warehouse_id IS DISTINCT FROM n.warehouse_id THEN 'warehouse_id' END
    ], lambda c: c IS NOT NULL) AS differing
    FROM old o FULL JOIN new n ON o.id = n.id
)
SELECT id, CASE WHEN had AND has THEN 'changed' WHEN has THEN 'added' ELSE 'removed' END AS change,
       CASE WHEN had AND has THEN differing ELSE [] END AS changed_columns
FROM compared
WHERE NOT (had AND has AND len(differing) = 0)
