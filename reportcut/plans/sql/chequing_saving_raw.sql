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
h_CS AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content, s.copies,
           'CS' AS segment_code, 'chequing and saving' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 134) AS seg
    FROM (SELECT *, string_split(mfile, ' CS ') AS parts FROM scr1) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
h0 AS (
    SELECT * FROM h_CS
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
           substr(seg, 35, 3) AS telephone_area_code,
           substr(seg, 39, 8) AS telephone_number,
           substr(seg, 48, 4) AS extension,
           substr(seg, 53, 10) AS member_number,
           substr(seg, 64, 7) AS date_opened,
           substr(seg, 81, 15) AS amount,
           substr(seg, 97, 1) AS type_account,
           substr(seg, 99, 2) AS narrative_code_1,
           substr(seg, 102, 1) AS status_code,
           substr(seg, 104, 15) AS nsf_information,
           substr(seg, 120, 15) AS account_number
    FROM k
)
SELECT match_flag, bus_ptnr, file_date, foreign_bureau_code, date_reported, name_member, telephone_area_code, telephone_number, extension, member_number, date_opened, amount, type_account, narrative_code_1, status_code, nsf_information, account_number,
       segment_code, segment_description, order_in_segment
FROM f
WHERE ((regexp_replace(telephone_area_code, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(telephone_area_code, '^\s+|\s+$', '', 'g'), '[0-9]+')) AND ((regexp_replace(member_number, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(member_number, '^\s+|\s+$', '', 'g'), '[0-9]{3}\pL{2}[0-9]+')) AND contains('ABCDEFGHIJKLMNOPQSTUVWXY ', type_account) AND contains('ABCDQTUXZ ', status_code)
