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
h_GN AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content, s.copies,
           'GN' AS segment_code, 'garnishment' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 280) AS seg
    FROM (SELECT *, string_split(mfile, ' GN ') AS parts FROM scr1) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
h0 AS (
    SELECT * FROM h_GN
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
           substr(seg, 6, 7) AS date_reported,
           substr(seg, 14, 20) AS name_court,
           substr(seg, 47, 10) AS court_number,
           substr(seg, 58, 6) AS amount,
           substr(seg, 65, 7) AS date_satisfied,
           substr(seg, 73, 7) AS date_checked,
           substr(seg, 81, 2) AS narrative_code_1,
           substr(seg, 84, 2) AS narrative_code_2,
           substr(seg, 87, 42) AS case_number,
           substr(seg, 130, 30) AS plaintiff,
           substr(seg, 161, 12) AS plaintiff_continued,
           substr(seg, 174, 40) AS garnishee,
           substr(seg, 215, 66) AS defendant
    FROM k
)
SELECT match_flag, bus_ptnr, file_date, foreign_bureau_code, date_reported, name_court, court_number, amount, date_satisfied, date_checked, narrative_code_1, narrative_code_2, case_number, plaintiff, plaintiff_continued, garnishee, defendant,
       segment_code, segment_description, order_in_segment
FROM f
WHERE ((regexp_replace(date_reported, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(date_reported, '(?s)[0-9]{2}.[0-9]+')) AND ((regexp_replace(date_checked, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(date_checked, '(?s)[0-9]{2}.[0-9]+')) AND ((regexp_replace(date_satisfied, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(date_satisfied, '(?s)[0-9]{2}.[0-9]+'))
