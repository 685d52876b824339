WITH scr AS (
    SELECT id, file_name, file_date, business_partner_id, loaded_at, file_raw_content,
           substr(file_raw_content, strpos(file_raw_content, 'FULL')) AS mfile
    FROM credit_reports
    WHERE strpos(file_raw_content, 'FULL') > 0
),
bs_h_BS AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'BS' AS segment_code, 'bureau score' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 79) AS seg
    FROM (SELECT *, string_split(mfile, ' BS ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
bs_h AS (
    SELECT * FROM bs_h_BS
),
bs_f AS (
    SELECT id AS bus_ptnr, file_date, segment_code, segment_description, order_in_segment, seg,
           substr(seg, 4, 5) AS product_score,
           substr(seg, 10, 2) AS first_reason_code,
           substr(seg, 13, 2) AS second_reason_code,
           substr(seg, 16, 2) AS third_reason_code,
           substr(seg, 19, 2) AS fourth_reason_code,
           substr(seg, 22, 1) AS reject_message_code,
           substr(seg, 27, 2) AS reserved,
           substr(seg, 78, 2) AS product_identifier
    FROM bs_h
),
bs_v AS (
    SELECT *, ((regexp_full_match(regexp_replace(product_score, '^\s+|\s+$', '', 'g'), '[0-9]+') OR regexp_full_match(product_score, '[+-][0-9]+\s*')) AND length(product_score) > 0) AS kept FROM bs_f
),
bs AS (
    SELECT bus_ptnr, file_date,
       (CASE WHEN regexp_full_match(regexp_replace(product_score, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN CAST(regexp_replace(product_score, '^\s+|\s+$', '', 'g') AS BIGINT) END) AS product_score,
       first_reason_code,
       second_reason_code,
       third_reason_code,
       fourth_reason_code,
       reject_message_code,
       reserved,
       product_identifier,
       segment_code, segment_description, order_in_segment
    FROM bs_v WHERE kept
)
, h AS (SELECT DISTINCT (CASE WHEN regexp_full_match(trim(substr(mfile, 163, 9)), '[0-9]{9}') THEN trim(substr(mfile, 163, 9)) END) AS sin, id, file_date FROM scr),
sc AS (
    SELECT bus_ptnr AS id, arg_min(product_score, order_in_segment * 100000000 + product_score) AS score
    FROM bs WHERE product_score IS NOT NULL GROUP BY bus_ptnr
),
j AS (SELECT h.sin, h.id, h.file_date, sc.score FROM h JOIN sc ON h.id = sc.id WHERE h.sin IS NOT NULL),
w AS (
    SELECT sin, id, file_date, score,
           lag(id) OVER (PARTITION BY sin ORDER BY file_date, id) AS previous_id,
           lag(score) OVER (PARTITION BY sin ORDER BY file_date, id) AS previous_score
    FROM j
)
SELECT sin AS subjects_sin, id, file_date, score, previous_id, previous_score, score - previous_score AS score_change
FROM w WHERE previous_id IS NOT NULL
