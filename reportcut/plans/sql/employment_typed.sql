WITH scr AS (
    SELECT id, file_name, file_date, business_partner_id, loaded_at, file_raw_content,
           substr(file_raw_content, strpos(file_raw_content, 'FULL')) AS mfile
    FROM credit_reports
    WHERE file_date BETWEEN DATE '2024-02-01' AND DATE '2024-02-29' AND strpos(file_raw_content, 'FULL') > 0
),
h_ES AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'ES' AS segment_code, 'current employment situation' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 3 + 1 + 0 AS BIGINT), 126) AS seg
    FROM (SELECT *, string_split(mfile, 'ES ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
h_EF AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'EF' AS segment_code, 'former employment situation' AS segment_description, 1 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 126) AS seg
    FROM (SELECT *, string_split(mfile, ' EF ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
h_E2 AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'E2' AS segment_code, 'former employment situation' AS segment_description, 2 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 126) AS seg
    FROM (SELECT *, string_split(mfile, ' E2 ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
h AS (
    SELECT * FROM h_ES
    UNION ALL SELECT * FROM h_EF
    UNION ALL SELECT * FROM h_E2
),
f AS (
    SELECT id AS bus_ptnr, file_date, segment_code, segment_description, order_in_segment, seg,
           substr(seg, 4, 34) AS occupation,
           substr(seg, 39, 34) AS employer,
           substr(seg, 81, 8) AS city_of_employment,
           substr(seg, 90, 2) AS province_of_employment,
           (substr(substr(seg, 93, 7), 4, 4) || substr(substr(seg, 93, 7), 1, 2)) AS date_employed,
           (substr(substr(seg, 101, 7), 4, 4) || substr(substr(seg, 101, 7), 1, 2)) AS date_verified,
           substr(seg, 109, 1) AS verification_status,
           substr(seg, 111, 8) AS salary,
           (substr(substr(seg, 120, 7), 4, 4) || substr(substr(seg, 120, 7), 1, 2)) AS date_left
    FROM h
)
SELECT bus_ptnr, file_date,
       occupation,
       employer,
       city_of_employment,
       province_of_employment,
       date_employed,
       date_verified,
       verification_status,
       (CASE WHEN regexp_full_match(regexp_replace((CASE WHEN suffix(salary, 'NV') THEN substr(salary, 1, length(salary) - 2) ELSE salary END), '^\s+|\s+$', '', 'g'), '\$?\s*[+-]?[0-9]+\s*[KM]?') THEN CAST(regexp_extract(regexp_replace((CASE WHEN suffix(salary, 'NV') THEN substr(salary, 1, length(salary) - 2) ELSE salary END), '^\s+|\s+$', '', 'g'), '^\$?\s*([+-]?[0-9]+)', 1) AS BIGINT) * (CASE regexp_extract(regexp_replace((CASE WHEN suffix(salary, 'NV') THEN substr(salary, 1, length(salary) - 2) ELSE salary END), '^\s+|\s+$', '', 'g'), '([KM])$', 1) WHEN 'K' THEN 1000 WHEN 'M' THEN 1000000 ELSE 1 END) END) AS monthly_salary,
       CASE WHEN suffix(salary, 'NV') THEN 'NV' ELSE '' END AS monthly_salary_indicator,
       date_left,
       segment_code, segment_description, order_in_segment
FROM f
WHERE (((regexp_replace(date_employed, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(date_employed, '^\s+|\s+$', '', 'g'), '[0-9]{6}')) AND ((regexp_replace(date_verified, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(date_verified, '^\s+|\s+$', '', 'g'), '[0-9]{6}')) AND ((regexp_replace(date_left, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(date_left, '^\s+|\s+$', '', 'g'), '[0-9]{6}')) AND ((regexp_replace(city_of_employment, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(city_of_employment, '^\s+|\s+$', '', 'g'), '\pL+')) AND ((regexp_replace(province_of_employment, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(province_of_employment, '^\s+|\s+$', '', 'g'), '\pL+')) AND contains(salary, '$')) AND length(date_employed) > 0 AND length(date_verified) > 0 AND length(date_left) > 0 AND length(city_of_employment) > 0 AND length(province_of_employment) > 0 AND length(salary) > 0
