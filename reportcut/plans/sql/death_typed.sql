WITH scr AS (
    SELECT id, file_name, file_date, business_partner_id, loaded_at, file_raw_content,
           substr(file_raw_content, strpos(file_raw_content, 'FULL')) AS mfile
    FROM credit_reports
    WHERE file_date BETWEEN DATE '2024-02-01' AND DATE '2024-02-29' AND strpos(file_raw_content, 'FULL') > 0
),
t_h_DT AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'DT' AS segment_code, 'death' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 3 + 1 + 0 AS BIGINT), 10) AS seg
    FROM (SELECT *, string_split(mfile, 'DT ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
t_h AS (
    SELECT * FROM t_h_DT
),
t_f AS (
    SELECT id AS bus_ptnr, file_date, segment_code, segment_description, order_in_segment, seg,
           (substr(substr(seg, 4, 7), 4, 4) || substr(substr(seg, 4, 7), 1, 2)) AS subject_death_date
    FROM t_h
),
t_v AS (
    SELECT *, ((((regexp_replace(subject_death_date, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(subject_death_date, '^\s+|\s+$', '', 'g'), '[0-9]{6}')) AND NOT (regexp_replace(subject_death_date, '^\s+|\s+$', '', 'g') = '')) AND length(subject_death_date) > 0) AS kept FROM t_f
),
t AS (
    SELECT bus_ptnr, file_date,
       subject_death_date,
       segment_code, segment_description, order_in_segment
    FROM t_v WHERE kept
)
SELECT * FROM t
