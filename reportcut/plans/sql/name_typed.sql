WITH scr AS (
    SELECT id, file_name, file_date, business_partner_id, loaded_at, file_raw_content,
           substr(file_raw_content, strpos(file_raw_content, 'FULL')) AS mfile
    FROM credit_reports
    WHERE file_date BETWEEN DATE '2024-02-01' AND DATE '2024-02-29' AND strpos(file_raw_content, 'FULL') > 0
),
h_AK AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'AK' AS segment_code, 'also known as' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 97) AS seg
    FROM (SELECT *, string_split(mfile, ' AK ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
h_FN AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'FN' AS segment_code, 'also known as' AS segment_description, 1 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 3 + 1 + 0 AS BIGINT), 97) AS seg
    FROM (SELECT *, string_split(mfile, 'FN ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
h AS (
    SELECT * FROM h_AK
    UNION ALL SELECT * FROM h_FN
),
f AS (
    SELECT id AS bus_ptnr, file_date, segment_code, segment_description, order_in_segment, seg,
           substr(seg, 4, 25) AS last_name,
           substr(seg, 30, 15) AS first_name,
           substr(seg, 46, 15) AS middle_name_initial,
           substr(seg, 62, 2) AS suffix,
           substr(seg, 81, 15) AS spouse_name,
           substr(seg, 97, 1) AS legal_name_change
    FROM h
)
SELECT bus_ptnr, file_date,
       last_name,
       first_name,
       middle_name_initial,
       suffix,
       spouse_name,
       legal_name_change,
       segment_code, segment_description, order_in_segment
FROM f
WHERE (((regexp_replace(last_name, '^\s+|\s+$', '', 'g') = '') OR (NOT starts_with(last_name, ' ') AND NOT regexp_matches(last_name, '[/*0-9]'))) AND ((regexp_replace(first_name, '^\s+|\s+$', '', 'g') = '') OR (NOT starts_with(first_name, ' ') AND NOT regexp_matches(first_name, '[/*0-9]'))) AND ((regexp_replace(middle_name_initial, '^\s+|\s+$', '', 'g') = '') OR (NOT starts_with(middle_name_initial, ' ') AND NOT regexp_matches(middle_name_initial, '[/*0-9]'))) AND ((regexp_replace(spouse_name, '^\s+|\s+$', '', 'g') = '') OR (NOT starts_with(spouse_name, ' ') AND NOT regexp_matches(spouse_name, '[/*0-9]'))) AND suffix IN ('SR','JR','1 ','2 ','3 ','4 ','XX','  ','') AND legal_name_change IN ('L',' ')) AND length(last_name) > 0 AND length(first_name) > 0 AND length(middle_name_initial) > 0 AND length(spouse_name) > 0 AND length(suffix) > 0 AND length(legal_name_change) > 0
