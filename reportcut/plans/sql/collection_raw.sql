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
h_CO AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content, s.copies,
           'CO' AS segment_code, 'collection' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 177) AS seg
    FROM (SELECT *, string_split(mfile, ' CO ') AS parts FROM scr1) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
h0 AS (
    SELECT * FROM h_CO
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
           substr(seg, 14, 20) AS name_member,
           substr(seg, 53, 10) AS member_number,
           substr(seg, 64, 6) AS amount,
           substr(seg, 71, 6) AS balance,
           substr(seg, 78, 1) AS type,
           substr(seg, 81, 2) AS narrative_code_1,
           substr(seg, 84, 2) AS narrative_code_2,
           substr(seg, 87, 2) AS industry_code,
           substr(seg, 90, 1) AS reason_code,
           substr(seg, 92, 7) AS date_paid,
           substr(seg, 100, 7) AS date_last_payment,
           substr(seg, 108, 50) AS creditors_account_number_and_name,
           substr(seg, 161, 17) AS ledger_number
    FROM k
)
SELECT match_flag, bus_ptnr, file_date, foreign_bureau_code, date_reported, name_member, member_number, amount, balance, type, narrative_code_1, narrative_code_2, industry_code, reason_code, date_paid, date_last_payment, creditors_account_number_and_name, ledger_number,
       segment_code, segment_description, order_in_segment
FROM f
WHERE type IN ('P','U',' ') AND ((regexp_replace(date_reported, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(date_reported, '(?s)[0-9]{2}.[0-9]+')) AND ((regexp_replace(date_paid, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(date_paid, '(?s)[0-9]{2}.[0-9]+')) AND ((regexp_replace(date_last_payment, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(date_last_payment, '(?s)[0-9]{2}.[0-9]+')) AND length(regexp_replace(member_number, '^\s+|\s+$', '', 'g')) = 10
