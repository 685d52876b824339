WITH scr AS (
    SELECT id, file_name, file_date, business_partner_id, loaded_at, file_raw_content,
           substr(file_raw_content, strpos(file_raw_content, 'FULL')) AS mfile
    FROM credit_reports
    WHERE file_date BETWEEN DATE '2024-02-01' AND DATE '2024-02-29' AND strpos(file_raw_content, 'FULL') > 0
),
t_h_OI AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'OI' AS segment_code, 'other income' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 68) AS seg
    FROM (SELECT *, string_split(mfile, ' OI ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
t_h AS (
    SELECT * FROM t_h_OI
),
t_f AS (
    SELECT id AS bus_ptnr, file_date, segment_code, segment_description, order_in_segment, seg,
           (substr(substr(seg, 4, 7), 4, 4) || substr(substr(seg, 4, 7), 1, 2)) AS date_reported,
           substr(seg, 12, 6) AS income_amount,
           substr(seg, 19, 40) AS income_source,
           (substr(substr(seg, 60, 7), 4, 4) || substr(substr(seg, 60, 7), 1, 2)) AS date_verified,
           substr(seg, 68, 1) AS verification_status
    FROM t_h
),
t_v AS (
    SELECT *, ((((regexp_replace(date_reported, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(date_reported, '^\s+|\s+$', '', 'g'), '[0-9]{6}')) AND ((regexp_replace(date_verified, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(date_verified, '^\s+|\s+$', '', 'g'), '[0-9]{6}'))) AND length(date_reported) > 0 AND length(date_verified) > 0) AS kept FROM t_f
),
t AS (
    SELECT bus_ptnr, file_date,
       date_reported,
       (CASE WHEN regexp_full_match(regexp_replace(income_amount, '^\s+|\s+$', '', 'g'), '\$?\s*[+-]?[0-9]+\s*[KM]?') THEN CAST(regexp_extract(regexp_replace(income_amount, '^\s+|\s+$', '', 'g'), '^\$?\s*([+-]?[0-9]+)', 1) AS BIGINT) * (CASE regexp_extract(regexp_replace(income_amount, '^\s+|\s+$', '', 'g'), '([KM])$', 1) WHEN 'K' THEN 1000 WHEN 'M' THEN 1000000 ELSE 1 END) END) AS income_amount,
       income_source,
       date_verified,
       verification_status,
       segment_code, segment_description, order_in_segment
    FROM t_v WHERE kept
)
SELECT * FROM t
