-- profile_labels: what the model returns, stated in plain SQL over the raw source tables (DuckDB).
WITH profile_labels AS (
    SELECT lower(trim(status)) AS normal_label, count(*) AS row_count, count(DISTINCT status) AS spellings,
           count(*) FILTER (WHERE status <> trim(status)) AS rows_with_blanks,
           count(*) FILTER (WHERE trim(status) <> lower(trim(status))) AS rows_not_lower
    FROM ret_orders GROUP BY lower(trim(status))
)
SELECT * FROM profile_labels
