-- profile_join: what the model returns, stated in plain SQL over the raw source tables (DuckDB).
WITH stg_tickets AS (
    SELECT id AS ticket_id, customer_id, order_id, lower(issue_type) AS issue_type, lower(priority) AS priority,
           lower(status) AS ticket_status, description AS ticket_description, created_at, resolved_at,
           CAST(date_diff('hour', date_trunc('hour', created_at), date_trunc('hour', resolved_at)) AS BIGINT)
               AS resolution_hours,
           _fivetran_deleted AS is_deleted, _fivetran_synced AS fivetran_synced_at
    FROM ret_tickets WHERE (_fivetran_deleted IS NULL OR NOT _fivetran_deleted)
),
join_child_keys AS (
    SELECT order_id AS k, count(*) AS n FROM stg_tickets WHERE order_id IS NOT NULL GROUP BY order_id
),
stg_orders AS (
    SELECT id AS order_id, customer_id, order_date, lower(status) AS order_status, shipping_method,
           shipping_address, shipping_city, upper(shipping_state) AS shipping_state, shipping_zip,
           subtotal, tax_amount, shipping_cost, total_amount, created_at, updated_at, _fivetran_deleted AS is_deleted, _fivetran_synced AS fivetran_synced_at
    FROM ret_orders WHERE (_fivetran_deleted IS NULL OR NOT _fivetran_deleted)
),
join_parent_keys AS (
    SELECT order_id AS k, count(*) AS n FROM stg_orders WHERE order_id IS NOT NULL GROUP BY order_id
),
join_matched AS (
    SELECT c.k, c.n AS children, p.n AS parents FROM join_child_keys c JOIN join_parent_keys p ON c.k = p.k
),
join_stats AS (
    SELECT (SELECT count(*) FROM stg_tickets) AS child_rows,
           (SELECT count(DISTINCT ticket_id) FROM stg_tickets) AS distinct_child_ids,
           (SELECT count(order_id) FROM stg_tickets) AS rows_with_key,
           (SELECT count(*) FROM join_child_keys) AS distinct_keys,
           (SELECT CAST(coalesce(sum(children), 0) AS BIGINT) FROM join_matched) AS matched_rows,
           (SELECT count(*) FROM join_matched) AS matched_keys,
           (SELECT coalesce(max(children), 0) FROM join_matched) AS max_children_per_key,
           (SELECT coalesce(max(parents), 0) FROM join_matched) AS max_parents_per_key
),
profile_join AS (
    SELECT *,
           CASE WHEN matched_rows = 0 THEN 'no relationship'
                WHEN max_children_per_key = 1 AND max_parents_per_key = 1 THEN 'one-to-one'
                WHEN max_children_per_key > 1 AND max_parents_per_key = 1 THEN 'many-to-one'
                ELSE 'many-to-many' END AS relationship_class,
           rows_with_key > matched_rows AS partially_unmatched
    FROM join_stats
)
SELECT * FROM profile_join
