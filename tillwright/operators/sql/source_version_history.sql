-- Every version of an order row with the period it was current.
WITH versions AS (
    SELECT * FROM ret_orders QUALIFY row_number() OVER (PARTITION BY ctid_fivetran_id) = 1
), periods AS (
    SELECT v.*, v._fivetran_synced AS valid_from,
           (SELECT min(later._fivetran_synced) FROM versions AS later
            WHERE later.id = v.id AND (later._fivetran_synced, later.ctid_fivetran_id) > (v._fivetran_synced, v.ctid_fivetran_id)) AS valid_to
    FROM versions AS v
)
SELECT *, valid_to IS NULL AND _fivetran_deleted IS NOT TRUE AS is_current
FROM periods
