WITH scr AS (
    SELECT id, file_name, file_date, business_partner_id, loaded_at, file_raw_content,
           substr(file_raw_content, strpos(file_raw_content, 'FULL')) AS mfile
    FROM credit_reports
    WHERE file_date BETWEEN DATE '2024-02-01' AND DATE '2024-02-29' AND strpos(file_raw_content, 'FULL') > 0
),
t_h_CD AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'CD' AS segment_code, 'consumer declaration' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 428) AS seg
    FROM (SELECT *, string_split(mfile, ' CD ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
t_h AS (
    SELECT * FROM t_h_CD
),
t_f AS (
    SELECT id AS bus_ptnr, file_date, segment_code, segment_description, order_in_segment, seg,
           (substr(substr(seg, 4, 7), 4, 4) || substr(substr(seg, 4, 7), 1, 2)) AS date_reported,
           (substr(substr(seg, 12, 7), 4, 4) || substr(substr(seg, 12, 7), 1, 2)) AS date_purged,
           substr(seg, 20, 60) AS declaration,
           substr(seg, 81, 78) AS declaration_continued_1,
           substr(seg, 161, 78) AS declaration_continued_2,
           substr(seg, 241, 78) AS declaration_continued_3,
           substr(seg, 321, 78) AS declaration_continued_4,
           substr(seg, 401, 28) AS declaration_continued_end
    FROM t_h
),
t_v AS (
    SELECT *, ((((regexp_replace(date_reported, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(date_reported, '^\s+|\s+$', '', 'g'), '[0-9]{6}')) AND ((regexp_replace(date_purged, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(date_purged, '^\s+|\s+$', '', 'g'), '[0-9]{6}'))) AND length(date_reported) > 0 AND length(date_purged) > 0) AS kept FROM t_f
),
t AS (
    SELECT bus_ptnr, file_date,
       date_reported,
       date_purged,
       declaration,
       declaration_continued_1,
       declaration_continued_2,
       declaration_continued_3,
       declaration_continued_4,
       declaration_continued_end,
       segment_code, segment_description, order_in_segment
    FROM t_v WHERE kept
)
SELECT * FROM t
