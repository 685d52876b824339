SELECT * FROM credit_reports
WHERE file_date BETWEEN DATE '2024-02-01' AND DATE '2024-02-29'
ORDER BY business_partner_id, file_date, id, loaded_at, file_raw_content NULLS LAST
LIMIT 20
