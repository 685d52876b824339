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
h_BP AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content, s.copies,
           'BP' AS segment_code, 'bankruptcy' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 3 + 1 + 0 AS BIGINT), 143) AS seg
    FROM (SELECT *, string_split(mfile, 'BP ') AS parts FROM scr1) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
h0 AS (
    SELECT * FROM h_BP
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
           substr(seg, 64, 1) AS type_bankruptcy,
           substr(seg, 66, 1) AS how_filed,
           substr(seg, 68, 1) AS deposition_codes,
           substr(seg, 70, 6) AS amount_liability,
           substr(seg, 81, 6) AS asset_amount,
           substr(seg, 88, 7) AS date_settled,
           substr(seg, 96, 2) AS narrative_code_1,
           substr(seg, 99, 2) AS narrative_code_2,
           substr(seg, 102, 42) AS case_number
    FROM k
)
SELECT match_flag, bus_ptnr, file_date, foreign_bureau_code, date_filed, name_court, court_number, type_bankruptcy, how_filed, deposition_codes, amount_liability, asset_amount, date_settled, narrative_code_1, narrative_code_2, case_number,
       segment_code, segment_description, order_in_segment
FROM f
WHERE how_filed IN ('S','J',' ') AND type_bankruptcy IN ('B','I',' ')
