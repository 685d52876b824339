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
h_LI AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content, s.copies,
           'LI' AS segment_code, 'legal item' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 3 + 1 + 0 AS BIGINT), 300) AS seg
    FROM (SELECT *, string_split(mfile, 'LI ') AS parts FROM scr1) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
h0 AS (
    SELECT * FROM h_LI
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
           substr(seg, 4, 1) AS foreign_bureau_code,
           substr(seg, 6, 7) AS date_filed,
           substr(seg, 14, 20) AS name_court,
           substr(seg, 53, 10) AS court_number,
           substr(seg, 64, 6) AS amount,
           substr(seg, 71, 1) AS type_code,
           substr(seg, 73, 7) AS date_satisfied,
           substr(seg, 81, 1) AS status_code,
           substr(seg, 83, 7) AS date_verified,
           substr(seg, 91, 2) AS narrative_code_1,
           substr(seg, 94, 2) AS narrative_code_2,
           substr(seg, 97, 40) AS defendant,
           substr(seg, 138, 22) AS case_number,
           substr(seg, 161, 20) AS case_number_continued,
           substr(seg, 182, 40) AS plaintiff,
           substr(seg, 241, 60) AS laywer_name_address
    FROM k
)
SELECT match_flag, bus_ptnr, file_date, foreign_bureau_code, date_filed, name_court, court_number, amount, type_code, date_satisfied, status_code, date_verified, narrative_code_1, narrative_code_2, defendant, case_number, case_number_continued, plaintiff, laywer_name_address,
       segment_code, segment_description, order_in_segment
FROM f
WHERE (type_code IN ('A','J','F') OR status_code IN ('D','S','T')) AND NOT contains(amount, '\') AND length(name_court) > 0 AND NOT starts_with(name_court, ' ')
