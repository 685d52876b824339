WITH c AS (
    SELECT strftime(file_date, '%Y%m') AS file_month, business_partner_id, count(*) AS reports
    FROM credit_reports GROUP BY 1, 2
), r AS (
    SELECT *, row_number() OVER (PARTITION BY file_month ORDER BY reports DESC, business_partner_id) AS rank FROM c
)
SELECT file_month, CAST(rank AS INTEGER) AS rank, business_partner_id, reports FROM r WHERE rank <= 5
