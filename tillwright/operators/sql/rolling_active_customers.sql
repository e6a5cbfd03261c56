-- Every day's customers counted anew from all orders of each period.
WITH orders AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY _fivetran_synced DESC, ctid_fivetran_id DESC) AS _version FROM ret_orders
    ) WHERE _version = 1 AND _fivetran_deleted IS NOT TRUE
),
active AS (
    SELECT DISTINCT customer_id, CAST(order_date AS DATE) AS day
    FROM orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND lower(trim(status)) NOT IN ('pending', 'cancelled')
),
calendar AS (
    SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS activity_date FROM active
)
SELECT activity_date,
       count(DISTINCT customer_id) FILTER (day = activity_date) AS active_1_day,
       count(DISTINCT customer_id) FILTER (day > activity_date - 7) AS active_7_days,
       count(DISTINCT customer_id) AS active_28_days
FROM calendar LEFT JOIN active ON day > activity_date - 28 AND day <= activity_date
GROUP BY activity_date
