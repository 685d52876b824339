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
h_BS AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content, s.copies,
           'BS' AS segment_code, 'bureau score' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 79) AS seg
    FROM (SELECT *, string_split(mfile, ' BS ') AS parts FROM scr1) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
h0 AS (
    SELECT * FROM h_BS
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
           substr(seg, 4, 5) AS product_score,
           substr(seg, 10, 2) AS first_reason_code,
           substr(seg, 13, 2) AS second_reason_code,
           substr(seg, 16, 2) AS third_reason_code,
           substr(seg, 19, 2) AS fourth_reason_code,
           substr(seg, 22, 1) AS reject_message_code,
           substr(seg, 27, 2) AS reserved,
           substr(seg, 78, 2) AS product_identifier
    FROM k
)
SELECT match_flag, bus_ptnr, file_date, product_score, first_reason_code, second_reason_code, third_reason_code, fourth_reason_code, reject_message_code, reserved, product_identifier,
       segment_code, segment_description, order_in_segment
FROM f
WHERE regexp_full_match(regexp_replace(product_score, '^\s+|\s+$', '', 'g'), '[0-9]+') OR regexp_full_match(product_score, '[+-][0-9]+\s*')
