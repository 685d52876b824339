WITH scr AS (
    SELECT id, file_name, file_date, business_partner_id, loaded_at, file_raw_content,
           substr(file_raw_content, strpos(file_raw_content, 'FULL')) AS mfile
    FROM credit_reports
    WHERE strpos(file_raw_content, 'FULL') > 0
),
h AS (SELECT id, file_date, business_partner_id, (CASE WHEN regexp_full_match(trim(substr(mfile, 163, 9)), '[0-9]{9}') THEN trim(substr(mfile, 163, 9)) END) AS sin FROM scr)
SELECT sin AS subjects_sin, count(DISTINCT id) AS reports, count(DISTINCT business_partner_id) AS partners,
       min(file_date) AS first_pull, max(file_date) AS last_pull
FROM h WHERE sin IS NOT NULL GROUP BY sin HAVING count(DISTINCT id) >= 2
