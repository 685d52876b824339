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
h_FC AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content, s.copies,
           'FC' AS segment_code, 'financial counselor' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 54) AS seg
    FROM (SELECT *, string_split(mfile, ' FC ') AS parts FROM scr1) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
h0 AS (
    SELECT * FROM h_FC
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
           substr(seg, 14, 10) AS member_number,
           substr(seg, 25, 6) AS amount,
           substr(seg, 32, 7) AS date_checked,
           substr(seg, 40, 7) AS date_settled,
           substr(seg, 48, 2) AS narrative_code_1,
           substr(seg, 51, 2) AS narrative_code_2,
           substr(seg, 54, 1) AS status_code
    FROM k
)
SELECT match_flag, bus_ptnr, file_date, foreign_bureau_code, date_reported, member_number, amount, date_checked, date_settled, narrative_code_1, narrative_code_2, status_code,
       segment_code, segment_description, order_in_segment
FROM f
WHERE regexp_full_match(date_reported, '(?s)[0-9]{2}.[0-9]+') AND regexp_full_match(date_checked, '(?s)[0-9]{2}.[0-9]+') AND regexp_full_match(date_settled, '(?s)[0-9]{2}.[0-9]+') AND status_code IN ('S','I','V') AND ((regexp_replace(member_number, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(member_number, '^\s+|\s+$', '', 'g'), '[0-9]{3}\pL{2}[0-9]+'))
