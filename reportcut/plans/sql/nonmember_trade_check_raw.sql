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
h_NT AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content, s.copies,
           'NT' AS segment_code, 'non-member trade check' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 93) AS seg
    FROM (SELECT *, string_split(mfile, ' NT ') AS parts FROM scr1) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
h0 AS (
    SELECT * FROM h_NT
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
           substr(seg, 4, 7) AS date_reported,
           substr(seg, 12, 1) AS type_code,
           substr(seg, 14, 1) AS rating_code_0_or_greater,
           substr(seg, 16, 1) AS rating_code_less_than_0,
           substr(seg, 18, 7) AS date_opened,
           substr(seg, 26, 2) AS narrative_code_1,
           substr(seg, 29, 2) AS narrative_code_2,
           substr(seg, 32, 40) AS customer_narrative,
           substr(seg, 72, 7) AS high_credit_amount,
           substr(seg, 81, 6) AS balance,
           substr(seg, 88, 6) AS past_due_amount
    FROM k
)
SELECT match_flag, bus_ptnr, file_date, date_reported, type_code, rating_code_0_or_greater, rating_code_less_than_0, date_opened, narrative_code_1, narrative_code_2, customer_narrative, high_credit_amount, balance, past_due_amount,
       segment_code, segment_description, order_in_segment
FROM f
WHERE regexp_full_match(date_reported, '(?s)[0-9]{2}.[0-9]+') AND regexp_full_match(date_opened, '(?s)[0-9]{2}.[0-9]+')
