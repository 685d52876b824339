WITH scr AS (
    SELECT id, file_name, file_date, business_partner_id, loaded_at, file_raw_content,
           substr(file_raw_content, strpos(file_raw_content, 'FULL')) AS mfile
    FROM credit_reports
    WHERE file_date BETWEEN DATE '2024-02-01' AND DATE '2024-02-29' AND strpos(file_raw_content, 'FULL') > 0
),
t_h_LO AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'LO' AS segment_code, 'local or special service' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 62) AS seg
    FROM (SELECT *, string_split(mfile, ' LO ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
t_h AS (
    SELECT * FROM t_h_LO
),
t_f AS (
    SELECT id AS bus_ptnr, file_date, segment_code, segment_description, order_in_segment, seg,
           (substr(substr(seg, 4, 7), 4, 4) || substr(substr(seg, 4, 7), 1, 2)) AS date_reported,
           substr(seg, 12, 20) AS name_member,
           substr(seg, 33, 3) AS telephone_area_code,
           substr(seg, 37, 8) AS telephone_number,
           substr(seg, 46, 4) AS extension,
           substr(seg, 51, 10) AS member_number,
           substr(seg, 62, 1) AS type_code
    FROM t_h
),
t_v AS (
    SELECT *, ((((regexp_replace(date_reported, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(date_reported, '^\s+|\s+$', '', 'g'), '[0-9]{6}')) AND ((regexp_replace(member_number, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(member_number, '^\s+|\s+$', '', 'g'), '[0-9]{3}\pL{2}[0-9]+'))) AND length(date_reported) > 0 AND length(member_number) > 0) AS kept FROM t_f
),
t AS (
    SELECT bus_ptnr, file_date,
       date_reported,
       name_member,
       telephone_area_code,
       telephone_number,
       extension,
       member_number,
       type_code,
       segment_code, segment_description, order_in_segment
    FROM t_v WHERE kept
)
SELECT * FROM t
