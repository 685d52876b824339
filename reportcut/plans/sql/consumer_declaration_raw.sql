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
h_CD AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content, s.copies,
           'CD' AS segment_code, 'consumer declaration' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 428) AS seg
    FROM (SELECT *, string_split(mfile, ' CD ') AS parts FROM scr1) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
h0 AS (
    SELECT * FROM h_CD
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
           substr(seg, 12, 7) AS date_purged,
           substr(seg, 20, 60) AS declaration,
           substr(seg, 81, 78) AS declaration_continued_1,
           substr(seg, 161, 78) AS declaration_continued_2,
           substr(seg, 241, 78) AS declaration_continued_3,
           substr(seg, 321, 78) AS declaration_continued_4,
           substr(seg, 401, 28) AS declaration_continued_end
    FROM k
)
SELECT match_flag, bus_ptnr, file_date, date_reported, date_purged, declaration, declaration_continued_1, declaration_continued_2, declaration_continued_3, declaration_continued_4, declaration_continued_end,
       segment_code, segment_description, order_in_segment
FROM f
WHERE length(regexp_replace(date_reported, '^\s+|\s+$', '', 'g')) = 7 AND regexp_full_match(date_reported, '(?s)[0-9]{2}.[0-9]+')
