-- int_customer_support_summary: what the model returns, stated in plain SQL over the raw source tables (DuckDB).
WITH stg_tickets AS (
    SELECT id AS ticket_id, customer_id, order_id, lower(issue_type) AS issue_type, lower(priority) AS priority,
           lower(status) AS ticket_status, description AS ticket_description, created_at, resolved_at,
           CAST(date_diff('hour', date_trunc('hour', created_at), date_trunc('hour', resolved_at)) AS BIGINT)
               AS resolution_hours,
           _fivetran_deleted AS is_deleted, _fivetran_synced AS fivetran_synced_at
    FROM ret_tickets WHERE (_fivetran_deleted IS NULL OR NOT _fivetran_deleted)
),
issue_counts AS (
    SELECT customer_id, issue_type,
           row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, issue_type ASC) AS issue_rank
    FROM stg_tickets WHERE issue_type IS NOT NULL GROUP BY customer_id, issue_type
),
int_customer_support_summary AS (
    SELECT t.customer_id, count(*) AS total_tickets,
           count(*) FILTER (WHERE ticket_status = 'open') AS open_tickets,
           count(*) FILTER (WHERE ticket_status = 'resolved') AS resolved_tickets,
           count(*) FILTER (WHERE ticket_status = 'closed') AS closed_tickets,
           count(*) FILTER (WHERE priority = 'high') AS high_priority_tickets,
           CAST(sum(resolution_hours) AS DOUBLE) / count(resolution_hours) AS avg_resolution_hours,
           min(created_at) AS first_ticket_date, max(created_at) AS last_ticket_date,
           any_value(i.issue_type) AS most_common_issue_type
    FROM stg_tickets t
    LEFT JOIN issue_counts i ON t.customer_id IS NOT DISTINCT FROM i.customer_id AND i.issue_rank = 1
    GROUP BY t.customer_id
)
SELECT * FROM int_customer_support_summary
