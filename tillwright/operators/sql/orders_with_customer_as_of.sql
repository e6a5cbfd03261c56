-- The version that starts last among those that apply; the first version applies to all earlier orders.
WITH orders AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY _fivetran_synced DESC, ctid_fivetran_id DESC) AS _version FROM ret_orders
    ) WHERE _version = 1 AND _fivetran_deleted IS NOT TRUE
),
versions AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at NULLS FIRST, _fivetran_synced, ctid_fivetran_id) AS place
    FROM ret_customers WHERE _fivetran_deleted IS NOT TRUE
),
chosen AS (
    SELECT o.id AS order_id, max(v.place) AS place
    FROM orders o JOIN versions v ON o.customer_id = v.id
    WHERE o.order_date IS NULL OR v.updated_at IS NULL OR v.updated_at <= o.order_date OR v.place = 1
    GROUP BY ALL
)
SELECT o.id AS order_id, o.customer_id, o.order_date, o.total_amount, v.ctid_fivetran_id AS customer_version, v.email, v.state, v.region, v.customer_type
FROM orders o LEFT JOIN chosen c ON o.id = c.order_id LEFT JOIN versions v ON o.customer_id = v.id AND c.place = v.place
