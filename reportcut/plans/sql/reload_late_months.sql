WITH l AS (
    SELECT file_month, max(finished_at) AS last_loaded_at FROM load_ledger
    WHERE profile = 'typed' AND target_table = 'header' AND status = 'done' GROUP BY file_month
), m AS (SELECT strftime(file_date, '%Y%m') AS file_month, loaded_at FROM credit_reports)
SELECT m.file_month, l.last_loaded_at,
       count(*) FILTER (WHERE l.last_loaded_at IS NULL OR m.loaded_at > l.last_loaded_at) AS late_rows,
       count(*) AS month_rows
FROM m LEFT JOIN l ON m.file_month = l.file_month
GROUP BY 1, 2
HAVING l.last_loaded_at IS NULL OR count(*) FILTER (WHERE m.loaded_at > l.last_loaded_at) > 0
