WITH scr AS (
    SELECT id, file_name, file_date, business_partner_id, loaded_at, file_raw_content,
           substr(file_raw_content, strpos(file_raw_content, 'FULL')) AS mfile
    FROM credit_reports
    WHERE file_date BETWEEN DATE '2024-02-01' AND DATE '2024-02-29' AND strpos(file_raw_content, 'FULL') > 0
),
t_h_GN AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'GN' AS segment_code, 'garnishment' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 280) AS seg
    FROM (SELECT *, string_split(mfile, ' GN ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
t_h AS (
    SELECT * FROM t_h_GN
),
t_f AS (
    SELECT id AS bus_ptnr, file_date, segment_code, segment_description, order_in_segment, seg,
           substr(seg, 4, 1) AS foreign_bureau_code,
           (substr(substr(seg, 6, 7), 4, 4) || substr(substr(seg, 6, 7), 1, 2)) AS date_reported,
           substr(seg, 14, 20) AS name_court,
           substr(seg, 47, 10) AS court_number,
           substr(seg, 58, 6) AS amount,
           (substr(substr(seg, 65, 7), 4, 4) || substr(substr(seg, 65, 7), 1, 2)) AS date_satisfied,
           (substr(substr(seg, 73, 7), 4, 4) || substr(substr(seg, 73, 7), 1, 2)) AS date_checked,
           substr(seg, 81, 2) AS narrative_code_1,
           substr(seg, 84, 2) AS narrative_code_2,
           substr(seg, 87, 42) AS case_number,
           substr(seg, 130, 30) AS plaintiff,
           substr(seg, 161, 12) AS plaintiff_continued,
           substr(seg, 174, 40) AS garnishee,
           substr(seg, 215, 66) AS defendant
    FROM t_h
),
t_v AS (
    SELECT *, ((((regexp_replace(date_reported, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(date_reported, '^\s+|\s+$', '', 'g'), '[0-9]{6}')) AND ((regexp_replace(date_checked, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(date_checked, '^\s+|\s+$', '', 'g'), '[0-9]{6}')) AND ((regexp_replace(date_satisfied, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(date_satisfied, '^\s+|\s+$', '', 'g'), '[0-9]{6}'))) AND length(date_reported) > 0 AND length(date_checked) > 0 AND length(date_satisfied) > 0) AS kept FROM t_f
),
t AS (
    SELECT bus_ptnr, file_date,
       foreign_bureau_code,
       date_reported,
       name_court,
       court_number,
       (CASE WHEN regexp_full_match(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '\$?\s*[+-]?[0-9]+\s*[KM]?') THEN CAST(regexp_extract(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '^\$?\s*([+-]?[0-9]+)', 1) AS BIGINT) * (CASE regexp_extract(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '([KM])$', 1) WHEN 'K' THEN 1000 WHEN 'M' THEN 1000000 ELSE 1 END) END) AS amount,
       date_satisfied,
       date_checked,
       narrative_code_1,
       narrative_code_2,
       case_number,
       plaintiff,
       plaintiff_continued,
       garnishee,
       defendant,
       segment_code, segment_description, order_in_segment
    FROM t_v WHERE kept
)
SELECT * FROM t
