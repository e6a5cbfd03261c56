-- stg_tickets: what the model returns, stated in plain SQL over the raw source tables (DuckDB).
WITH stg_tickets AS (
    SELECT id AS ticket_id, customer_id, order_id, lower(issue_type) AS issue_type, lower(priority) AS priority,
           lower(status) AS ticket_status, description AS ticket_description, created_at, resolved_at,
           CAST(date_diff('hour', date_trunc('hour', created_at), date_trunc('hour', resolved_at)) AS BIGINT)
               AS resolution_hours,
           _fivetran_deleted AS is_deleted, _fivetran_synced AS fivetran_synced_at
    FROM ret_tickets WHERE (_fivetran_deleted IS NULL OR NOT _fivetran_deleted)
)
SELECT * FROM stg_tickets
