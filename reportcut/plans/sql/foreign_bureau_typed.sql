WITH scr AS (
    SELECT id, file_name, file_date, business_partner_id, loaded_at, file_raw_content,
           substr(file_raw_content, strpos(file_raw_content, 'FULL')) AS mfile
    FROM credit_reports
    WHERE file_date BETWEEN DATE '2024-02-01' AND DATE '2024-02-29' AND strpos(file_raw_content, 'FULL') > 0
),
t_h_FI AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'FI' AS segment_code, 'foreign bureau inquries' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 53) AS seg
    FROM (SELECT *, string_split(mfile, ' FI ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
t_h AS (
    SELECT * FROM t_h_FI
),
t_f AS (
    SELECT id AS bus_ptnr, file_date, segment_code, segment_description, order_in_segment, seg,
           substr(seg, 4, 10) AS date_inquiry,
           substr(seg, 15, 18) AS city_narrative,
           substr(seg, 34, 20) AS province_narrative
    FROM t_h
),
t_v AS (
    SELECT *, ((TRUE) AND TRUE) AS kept FROM t_f
),
t AS (
    SELECT bus_ptnr, file_date,
       (CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(substr(regexp_replace(date_inquiry, '^\s+|\s+$', '', 'g'), 7), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substr(regexp_replace(date_inquiry, '^\s+|\s+$', '', 'g'), 7), '^\s+|\s+$', '', 'g') AS INTEGER) END) BETWEEN 1 AND 9999 AND (CASE WHEN regexp_full_match(regexp_replace(substr(regexp_replace(date_inquiry, '^\s+|\s+$', '', 'g'), 1, 2), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substr(regexp_replace(date_inquiry, '^\s+|\s+$', '', 'g'), 1, 2), '^\s+|\s+$', '', 'g') AS INTEGER) END) BETWEEN 1 AND 12 AND (CASE WHEN regexp_full_match(regexp_replace(substr(regexp_replace(date_inquiry, '^\s+|\s+$', '', 'g'), 4, 2), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substr(regexp_replace(date_inquiry, '^\s+|\s+$', '', 'g'), 4, 2), '^\s+|\s+$', '', 'g') AS INTEGER) END) >= 1 THEN TRY_CAST(printf('%04d-%02d-%02d', (CASE WHEN regexp_full_match(regexp_replace(substr(regexp_replace(date_inquiry, '^\s+|\s+$', '', 'g'), 7), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substr(regexp_replace(date_inquiry, '^\s+|\s+$', '', 'g'), 7), '^\s+|\s+$', '', 'g') AS INTEGER) END), (CASE WHEN regexp_full_match(regexp_replace(substr(regexp_replace(date_inquiry, '^\s+|\s+$', '', 'g'), 1, 2), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substr(regexp_replace(date_inquiry, '^\s+|\s+$', '', 'g'), 1, 2), '^\s+|\s+$', '', 'g') AS INTEGER) END), (CASE WHEN regexp_full_match(regexp_replace(substr(regexp_replace(date_inquiry, '^\s+|\s+$', '', 'g'), 4, 2), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substr(regexp_replace(date_inquiry, '^\s+|\s+$', '', 'g'), 4, 2), '^\s+|\s+$', '', 'g') AS INTEGER) END)) AS DATE) END) AS date_inquiry,
       city_narrative,
       province_narrative,
       segment_code, segment_description, order_in_segment
    FROM t_v WHERE kept
)
SELECT * FROM t
