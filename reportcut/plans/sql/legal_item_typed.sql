WITH scr AS (
    SELECT id, file_name, file_date, business_partner_id, loaded_at, file_raw_content,
           substr(file_raw_content, strpos(file_raw_content, 'FULL')) AS mfile
    FROM credit_reports
    WHERE file_date BETWEEN DATE '2024-02-01' AND DATE '2024-02-29' AND strpos(file_raw_content, 'FULL') > 0
),
t_h_LI AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'LI' AS segment_code, 'legal item' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 3 + 1 + 0 AS BIGINT), 300) AS seg
    FROM (SELECT *, string_split(mfile, 'LI ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
t_h AS (
    SELECT * FROM t_h_LI
),
t_f AS (
    SELECT id AS bus_ptnr, file_date, segment_code, segment_description, order_in_segment, seg,
           substr(seg, 4, 1) AS foreign_bureau_code,
           (substr(substr(seg, 6, 7), 4, 4) || substr(substr(seg, 6, 7), 1, 2)) AS date_filed,
           substr(seg, 14, 20) AS name_court,
           substr(seg, 53, 10) AS court_number,
           substr(seg, 64, 6) AS amount,
           substr(seg, 71, 1) AS type_code,
           (substr(substr(seg, 73, 7), 4, 4) || substr(substr(seg, 73, 7), 1, 2)) AS date_satisfied,
           substr(seg, 81, 1) AS status_code,
           substr(seg, 83, 7) AS date_verified,
           substr(seg, 91, 2) AS narrative_code_1,
           substr(seg, 94, 2) AS narrative_code_2,
           substr(seg, 97, 40) AS defendant,
           substr(seg, 138, 22) AS case_number,
           substr(seg, 161, 20) AS case_number_continued,
           substr(seg, 182, 40) AS plaintiff,
           substr(seg, 241, 60) AS laywer_name_address
    FROM t_h
),
t_v AS (
    SELECT *, (((type_code IN ('A','J','F') OR status_code IN ('D','S','T')) AND NOT contains(amount, '\') AND length(name_court) > 0 AND NOT starts_with(name_court, ' ') AND ((regexp_replace(date_filed, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(date_filed, '^\s+|\s+$', '', 'g'), '[0-9]{6}')) AND ((regexp_replace(date_satisfied, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(date_satisfied, '^\s+|\s+$', '', 'g'), '[0-9]{6}')) AND ((regexp_replace(narrative_code_1, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(narrative_code_1, '^\s+|\s+$', '', 'g'), '\pL{2}')) AND ((regexp_replace(narrative_code_2, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(narrative_code_2, '^\s+|\s+$', '', 'g'), '\pL{2}'))) AND length(type_code) > 0 AND length(status_code) > 0 AND length(amount) > 0 AND length(name_court) > 0 AND length(date_filed) > 0 AND length(date_satisfied) > 0 AND length(narrative_code_1) > 0 AND length(narrative_code_2) > 0) AS kept FROM t_f
),
t AS (
    SELECT bus_ptnr, file_date,
       foreign_bureau_code,
       date_filed,
       name_court,
       court_number,
       (CASE WHEN regexp_full_match(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '\$?\s*[+-]?[0-9]+\s*[KM]?') THEN CAST(regexp_extract(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '^\$?\s*([+-]?[0-9]+)', 1) AS BIGINT) * (CASE regexp_extract(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '([KM])$', 1) WHEN 'K' THEN 1000 WHEN 'M' THEN 1000000 ELSE 1 END) END) AS amount,
       type_code,
       date_satisfied,
       status_code,
       date_verified,
       narrative_code_1,
       narrative_code_2,
       defendant,
       case_number,
       case_number_continued,
       plaintiff,
       laywer_name_address,
       segment_code, segment_description, order_in_segment
    FROM t_v WHERE kept
)
SELECT * FROM t
