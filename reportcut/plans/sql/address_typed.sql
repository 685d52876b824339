WITH scr AS (
    SELECT id, file_name, file_date, business_partner_id, loaded_at, file_raw_content,
           substr(file_raw_content, strpos(file_raw_content, 'FULL')) AS mfile
    FROM credit_reports
    WHERE file_date BETWEEN DATE '2024-02-01' AND DATE '2024-02-29' AND strpos(file_raw_content, 'FULL') > 0
),
h_CA AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'CA' AS segment_code, 'current address' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 119) AS seg
    FROM (SELECT *, string_split(mfile, ' CA ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
h_FA AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'FA' AS segment_code, 'former address' AS segment_description, 1 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 119) AS seg
    FROM (SELECT *, string_split(mfile, ' FA ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
h_F2 AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'F2' AS segment_code, 'former address' AS segment_description, 2 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 119) AS seg
    FROM (SELECT *, string_split(mfile, ' F2 ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
h AS (
    SELECT * FROM h_CA
    UNION ALL SELECT * FROM h_FA
    UNION ALL SELECT * FROM h_F2
),
f AS (
    SELECT id AS bus_ptnr, file_date, segment_code, segment_description, order_in_segment, seg,
           substr(seg, 4, 10) AS street_number,
           substr(seg, 15, 26) AS street_name_direction_apartment,
           substr(seg, 81, 20) AS city,
           substr(seg, 102, 2) AS province,
           substr(seg, 105, 6) AS postal_code,
           (substr(substr(seg, 112, 7), 4, 4) || substr(substr(seg, 112, 7), 1, 2)) AS residence_since,
           substr(seg, 119, 1) AS indicator_code
    FROM h
)
SELECT bus_ptnr, file_date,
       street_number,
       street_name_direction_apartment,
       city,
       province,
       postal_code,
       residence_since,
       indicator_code,
       segment_code, segment_description, order_in_segment
FROM f
WHERE (length(regexp_replace(city, '^\s+|\s+$', '', 'g')) <= 4 AND length(regexp_replace(province, '^\s+|\s+$', '', 'g')) = 2 AND length(regexp_replace(postal_code, '^\s+|\s+$', '', 'g')) = 6 AND ((regexp_replace(residence_since, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(residence_since, '^\s+|\s+$', '', 'g'), '[0-9]{6}'))) AND length(city) > 0 AND length(province) > 0 AND length(postal_code) > 0 AND length(residence_since) > 0
