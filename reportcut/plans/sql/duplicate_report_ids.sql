SELECT id, count(*) AS copies, count(DISTINCT loaded_at) AS versions,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       count(DISTINCT coalesce(md5(file_raw_content), 'null')) AS contents
FROM credit_reports GROUP BY id HAVING count(*) >= 2
