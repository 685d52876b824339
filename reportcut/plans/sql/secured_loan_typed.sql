WITH scr AS (
    SELECT id, file_name, file_date, business_partner_id, loaded_at, file_raw_content,
           substr(file_raw_content, strpos(file_raw_content, 'FULL')) AS mfile
    FROM credit_reports
    WHERE file_date BETWEEN DATE '2024-02-01' AND DATE '2024-02-29' AND strpos(file_raw_content, 'FULL') > 0
),
t_h_FM AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'FM' AS segment_code, 'secured loan' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 3 + 1 + 0 AS BIGINT), 140) AS seg
    FROM (SELECT *, string_split(mfile, 'FM ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
t_h AS (
    SELECT * FROM t_h_FM
),
t_f AS (
    SELECT id AS bus_ptnr, file_date, segment_code, segment_description, order_in_segment, seg,
           substr(seg, 4, 1) AS foreign_bureau_code,
           (substr(substr(seg, 6, 7), 4, 4) || substr(substr(seg, 6, 7), 1, 2)) AS date_filed,
           substr(seg, 14, 20) AS name_court,
           substr(seg, 53, 10) AS court_number,
           substr(seg, 64, 2) AS industry_code,
           (substr(substr(seg, 67, 7), 4, 4) || substr(substr(seg, 67, 7), 1, 2)) AS maturity_date,
           substr(seg, 74, 3) AS narrative_code_1,
           substr(seg, 78, 2) AS narrative_code_2,
           regexp_replace(substr(seg, 81, 60), '^\s+', '') AS creditors_name_address_amount
    FROM t_h
),
t_v AS (
    SELECT *, ((((regexp_replace(industry_code, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(industry_code, '^\s+|\s+$', '', 'g'), '\pL{2}')) AND ((regexp_replace(narrative_code_1, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(narrative_code_1, '^\s+|\s+$', '', 'g'), '\pL{2}')) AND ((regexp_replace(narrative_code_2, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(narrative_code_2, '^\s+|\s+$', '', 'g'), '\pL{2}')) AND ((regexp_replace(date_filed, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(date_filed, '^\s+|\s+$', '', 'g'), '[0-9]{6}')) AND ((regexp_replace(maturity_date, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(maturity_date, '^\s+|\s+$', '', 'g'), '[0-9]{6}')) AND (creditors_name_address_amount = '' OR regexp_matches(creditors_name_address_amount, '^[0-9]'))) AND length(industry_code) > 0 AND length(narrative_code_1) > 0 AND length(narrative_code_2) > 0 AND length(date_filed) > 0 AND length(maturity_date) > 0 AND length(substr(seg, 81, 60)) > 0) AS kept FROM t_f
),
t AS (
    SELECT bus_ptnr, file_date,
       foreign_bureau_code,
       date_filed,
       name_court,
       court_number,
       industry_code,
       maturity_date,
       narrative_code_1,
       narrative_code_2,
       creditors_name_address_amount,
       segment_code, segment_description, order_in_segment
    FROM t_v WHERE kept
)
SELECT * FROM t
