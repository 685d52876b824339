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
h_TL AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content, s.copies,
           'TL' AS segment_code, 'tax lien' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 136) AS seg
    FROM (SELECT *, string_split(mfile, ' TL ') AS parts FROM scr1) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
h0 AS (
    SELECT * FROM h_TL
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
           substr(seg, 47, 10) AS court_number,
           substr(seg, 58, 6) AS amount,
           substr(seg, 65, 2) AS industry_code,
           substr(seg, 68, 7) AS date_released,
           substr(seg, 81, 7) AS date_verified,
           substr(seg, 89, 2) AS narrative_code_1,
           substr(seg, 92, 2) AS narrative_code_2,
           substr(seg, 95, 42) AS case_number
    FROM k
)
SELECT match_flag, bus_ptnr, file_date, foreign_bureau_code, date_filed, name_court, court_number, amount, industry_code, date_released, date_verified, narrative_code_1, narrative_code_2, case_number,
       segment_code, segment_description, order_in_segment
FROM f
WHERE regexp_full_match(date_filed, '(?s)[0-9]{2}.[0-9]+') AND regexp_full_match(date_verified, '(?s)[0-9]{2}.[0-9]+') AND regexp_full_match(date_released, '(?s)[0-9]{2}.[0-9]+') AND length(regexp_replace(industry_code, '^\s+|\s+$', '', 'g')) = 2
