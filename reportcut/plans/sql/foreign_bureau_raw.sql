WITH scr AS (
    SELECT id, file_name, file_date, business_partner_id, loaded_at, file_raw_content,
           substr(file_raw_content, strpos(file_raw_content, 'FULL')) AS mfile
    FROM credit_reports
    WHERE file_date BETWEEN DATE '2024-02-01' AND DATE '2024-02-29' AND strpos(file_raw_content, 'FULL') > 0
),
scr1 AS (
    SELECT DISTINCT id, file_name, file_date, business_partner_id, loaded_at, file_raw_content, mfile,
           count(*) OVER (PARTITION BY id, loaded_at) AS copies
    FROM scr
),
h_FB AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content, s.copies,
           'FB' AS segment_code, 'foreign bureau' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 72) AS seg
    FROM (SELECT *, string_split(mfile, ' FB ') AS parts FROM scr1) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
h_FI AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content, s.copies,
           'FI' AS segment_code, 'foreign bureau inquries' AS segment_description, 1 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 53) AS seg
    FROM (SELECT *, string_split(mfile, ' FI ') AS parts FROM scr1) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
h0 AS (
    SELECT * FROM h_FB
    UNION ALL SELECT * FROM h_FI
),
h AS (
    SELECT h0.*, c.copy_no
    FROM h0, unnest(range(1, CAST(h0.copies AS BIGINT) + 1)) AS c(copy_no)
),
k AS (
    SELECT *, row_number() OVER (ORDER BY business_partner_id, file_date, id, loaded_at, copy_no, code_rank, order_in_segment) - 1 AS counter
    FROM h
),
f AS (
    SELECT segment_code || id || strftime(file_date, '%Y%m%d') || printf('%010d', counter) AS match_flag,
           id AS bus_ptnr, file_date, segment_code, segment_description, order_in_segment,
           (CASE segment_code WHEN 'FB' THEN substr(seg, 4, 7) ELSE substr(seg, 4, 10) END) AS date_reported_or_inquries,
           (CASE segment_code WHEN 'FB' THEN substr(seg, 12, 1) ELSE '' END) AS foreign_bureau_code,
           (CASE segment_code WHEN 'FB' THEN substr(seg, 14, 18) ELSE substr(seg, 15, 18) END) AS city_narrative,
           (CASE segment_code WHEN 'FB' THEN substr(seg, 33, 40) ELSE substr(seg, 34, 20) END) AS province_narrative
    FROM k
)
SELECT match_flag, bus_ptnr, file_date, date_reported_or_inquries, foreign_bureau_code, city_narrative, province_narrative,
       segment_code, segment_description, order_in_segment
FROM f
WHERE CASE WHEN length(regexp_replace(date_reported_or_inquries, '^\s+|\s+$', '', 'g')) = 7 THEN regexp_full_match(date_reported_or_inquries, '(?s)[0-9]{2}.[0-9]+') ELSE regexp_full_match(date_reported_or_inquries, '(?s)[0-9]{2}.[0-9]{2}.[0-9]+') END
