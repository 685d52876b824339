WITH scr AS (
    SELECT id, file_name, file_date, business_partner_id, loaded_at, file_raw_content,
           substr(file_raw_content, strpos(file_raw_content, 'FULL')) AS mfile
    FROM credit_reports
    WHERE file_date BETWEEN DATE '2024-02-01' AND DATE '2024-02-29' AND strpos(file_raw_content, 'FULL') > 0
),
h_BS AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'BS' AS segment_code, 'bureau score' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 79) AS seg
    FROM (SELECT *, string_split(mfile, ' BS ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
h AS (
    SELECT * FROM h_BS
),
f AS (
    SELECT id AS bus_ptnr, file_date, segment_code, segment_description, order_in_segment, seg,
           substr(seg, 4, 5) AS product_score,
           substr(seg, 10, 2) AS first_reason_code,
           substr(seg, 13, 2) AS second_reason_code,
           substr(seg, 16, 2) AS third_reason_code,
           substr(seg, 19, 2) AS fourth_reason_code,
           substr(seg, 22, 1) AS reject_message_code,
           substr(seg, 27, 2) AS reserved,
           substr(seg, 78, 2) AS product_identifier
    FROM h
)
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
FROM f
WHERE (regexp_full_match(regexp_replace(product_score, '^\s+|\s+$', '', 'g'), '[0-9]+') OR regexp_full_match(product_score, '[+-][0-9]+\s*')) AND length(product_score) > 0
