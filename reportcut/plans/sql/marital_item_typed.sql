WITH scr AS (
    SELECT id, file_name, file_date, business_partner_id, loaded_at, file_raw_content,
           substr(file_raw_content, strpos(file_raw_content, 'FULL')) AS mfile
    FROM credit_reports
    WHERE file_date BETWEEN DATE '2024-02-01' AND DATE '2024-02-29' AND strpos(file_raw_content, 'FULL') > 0
),
t_h_MI AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'MI' AS segment_code, 'marital item' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 200) AS seg
    FROM (SELECT *, string_split(mfile, ' MI ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
t_h AS (
    SELECT * FROM t_h_MI
),
t_f AS (
    SELECT id AS bus_ptnr, file_date, segment_code, segment_description, order_in_segment, seg,
           substr(seg, 4, 1) AS foreign_bureau_code,
           (substr(substr(seg, 6, 7), 4, 4) || substr(substr(seg, 6, 7), 1, 2)) AS date_reported,
           substr(seg, 14, 20) AS name_court,
           substr(seg, 35, 3) AS telephone_area_code,
           substr(seg, 39, 8) AS telephone_number,
           substr(seg, 48, 4) AS extension,
           substr(seg, 53, 10) AS member_number,
           substr(seg, 64, 1) AS action_code,
           (substr(substr(seg, 66, 7), 4, 4) || substr(substr(seg, 66, 7), 1, 2)) AS date_verified,
           substr(seg, 81, 42) AS amount,
           substr(seg, 161, 40) AS additional_details
    FROM t_h
),
t_v AS (
    SELECT *, ((((regexp_replace(date_reported, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(date_reported, '^\s+|\s+$', '', 'g'), '[0-9]{6}')) AND ((regexp_replace(date_verified, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(date_verified, '^\s+|\s+$', '', 'g'), '[0-9]{6}')) AND ((regexp_replace(member_number, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(member_number, '^\s+|\s+$', '', 'g'), '[0-9]{3}\pL{2}[0-9]+')) AND action_code IN ('S',' ')) AND length(date_reported) > 0 AND length(date_verified) > 0 AND length(member_number) > 0 AND length(action_code) > 0) AS kept FROM t_f
),
t AS (
    SELECT bus_ptnr, file_date,
       foreign_bureau_code,
       date_reported,
       name_court,
       telephone_area_code,
       telephone_number,
       extension,
       member_number,
       action_code,
       date_verified,
       amount,
       additional_details,
       segment_code, segment_description, order_in_segment
    FROM t_v WHERE kept
)
SELECT * FROM t
