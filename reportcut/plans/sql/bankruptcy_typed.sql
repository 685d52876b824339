WITH scr AS (
    SELECT id, file_name, file_date, business_partner_id, loaded_at, file_raw_content,
           substr(file_raw_content, strpos(file_raw_content, 'FULL')) AS mfile
    FROM credit_reports
    WHERE file_date BETWEEN DATE '2024-02-01' AND DATE '2024-02-29' AND strpos(file_raw_content, 'FULL') > 0
),
t_h_BP AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'BP' AS segment_code, 'bankruptcy' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 3 + 1 + 0 AS BIGINT), 143) AS seg
    FROM (SELECT *, string_split(mfile, 'BP ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
t_h AS (
    SELECT * FROM t_h_BP
),
t_f AS (
    SELECT id AS bus_ptnr, file_date, segment_code, segment_description, order_in_segment, seg,
           substr(seg, 4, 1) AS foreign_bureau_code,
           (substr(substr(seg, 6, 7), 4, 4) || substr(substr(seg, 6, 7), 1, 2)) AS date_filed,
           substr(seg, 14, 20) AS name_court,
           substr(seg, 53, 10) AS court_number,
           substr(seg, 64, 1) AS type_bankruptcy,
           substr(seg, 66, 1) AS how_filed,
           substr(seg, 68, 1) AS deposition_codes,
           substr(seg, 70, 6) AS amount_liability,
           substr(seg, 81, 6) AS asset_amount,
           (substr(substr(seg, 88, 7), 4, 4) || substr(substr(seg, 88, 7), 1, 2)) AS date_settled,
           substr(seg, 96, 2) AS narrative_code_1,
           substr(seg, 99, 2) AS narrative_code_2,
           substr(seg, 102, 42) AS case_number
    FROM t_h
),
t_v AS (
    SELECT *, ((how_filed IN ('S','J',' ') AND type_bankruptcy IN ('B','I',' ') AND ((regexp_replace(case_number, '^\s+|\s+$', '', 'g') = '') OR NOT starts_with(case_number, ' ')) AND ((regexp_replace(date_filed, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(date_filed, '^\s+|\s+$', '', 'g'), '[0-9]{6}')) AND ((regexp_replace(date_settled, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(date_settled, '^\s+|\s+$', '', 'g'), '[0-9]{6}')) AND ((regexp_replace(narrative_code_1, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(narrative_code_1, '^\s+|\s+$', '', 'g'), '\pL{2}')) AND ((regexp_replace(narrative_code_2, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(narrative_code_2, '^\s+|\s+$', '', 'g'), '\pL{2}'))) AND length(how_filed) > 0 AND length(type_bankruptcy) > 0 AND length(case_number) > 0 AND length(date_filed) > 0 AND length(date_settled) > 0 AND length(narrative_code_1) > 0 AND length(narrative_code_2) > 0) AS kept FROM t_f
),
t AS (
    SELECT bus_ptnr, file_date,
       foreign_bureau_code,
       date_filed,
       name_court,
       court_number,
       type_bankruptcy,
       how_filed,
       deposition_codes,
       (CASE WHEN regexp_full_match(regexp_replace(amount_liability, '^\s+|\s+$', '', 'g'), '\$?\s*[+-]?[0-9]+\s*[KM]?') THEN CAST(regexp_extract(regexp_replace(amount_liability, '^\s+|\s+$', '', 'g'), '^\$?\s*([+-]?[0-9]+)', 1) AS BIGINT) * (CASE regexp_extract(regexp_replace(amount_liability, '^\s+|\s+$', '', 'g'), '([KM])$', 1) WHEN 'K' THEN 1000 WHEN 'M' THEN 1000000 ELSE 1 END) END) AS amount_liability,
       (CASE WHEN regexp_full_match(regexp_replace(asset_amount, '^\s+|\s+$', '', 'g'), '\$?\s*[+-]?[0-9]+\s*[KM]?') THEN CAST(regexp_extract(regexp_replace(asset_amount, '^\s+|\s+$', '', 'g'), '^\$?\s*([+-]?[0-9]+)', 1) AS BIGINT) * (CASE regexp_extract(regexp_replace(asset_amount, '^\s+|\s+$', '', 'g'), '([KM])$', 1) WHEN 'K' THEN 1000 WHEN 'M' THEN 1000000 ELSE 1 END) END) AS asset_amount,
       date_settled,
       narrative_code_1,
       narrative_code_2,
       case_number,
       segment_code, segment_description, order_in_segment
    FROM t_v WHERE kept
)
SELECT * FROM t
