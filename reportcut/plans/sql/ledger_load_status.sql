SELECT profile, target_table, file_month,
       CASE WHEN bool_or(status IN ('done', 'skipped_empty')) THEN 'done'
            WHEN bool_or(status = 'failed') THEN 'failed' ELSE 'started' END AS state,
       count(DISTINCT run_id) AS attempts, max(finished_at) AS last_finished_at,
       max(rows_written) FILTER (WHERE status = 'done') AS rows_written
FROM load_ledger GROUP BY 1, 2, 3
