WITH scr AS (
    SELECT id, file_name, file_date, business_partner_id, loaded_at, file_raw_content,
           substr(file_raw_content, strpos(file_raw_content, 'FULL')) AS mfile
    FROM credit_reports
    WHERE strpos(file_raw_content, 'FULL') > 0
),
iq_h_IQ AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'IQ' AS segment_code, 'inquries' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 63) AS seg
    FROM (SELECT *, string_split(mfile, ' IQ ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
iq_h AS (
    SELECT * FROM iq_h_IQ
),
iq_f AS (
    SELECT id AS bus_ptnr, file_date, segment_code, segment_description, order_in_segment, seg,
           substr(seg, 4, 10) AS date_inquiry,
           substr(seg, 15, 20) AS name_member,
           substr(seg, 36, 3) AS telephone_area_code,
           substr(seg, 40, 8) AS telephone_number,
           substr(seg, 49, 4) AS extension,
           substr(seg, 54, 10) AS member_number
    FROM iq_h
),
iq_v AS (
    SELECT *, ((((regexp_replace(member_number, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(member_number, '^\s+|\s+$', '', 'g'), '[0-9]{3}\pL{2}[0-9]+'))) AND length(member_number) > 0) AS kept FROM iq_f
),
iq AS (
    SELECT bus_ptnr, file_date,
       (CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(substr(regexp_replace(date_inquiry, '^\s+|\s+$', '', 'g'), 7), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substr(regexp_replace(date_inquiry, '^\s+|\s+$', '', 'g'), 7), '^\s+|\s+$', '', 'g') AS INTEGER) END) BETWEEN 1 AND 9999 AND (CASE WHEN regexp_full_match(regexp_replace(substr(regexp_replace(date_inquiry, '^\s+|\s+$', '', 'g'), 1, 2), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substr(regexp_replace(date_inquiry, '^\s+|\s+$', '', 'g'), 1, 2), '^\s+|\s+$', '', 'g') AS INTEGER) END) BETWEEN 1 AND 12 AND (CASE WHEN regexp_full_match(regexp_replace(substr(regexp_replace(date_inquiry, '^\s+|\s+$', '', 'g'), 4, 2), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substr(regexp_replace(date_inquiry, '^\s+|\s+$', '', 'g'), 4, 2), '^\s+|\s+$', '', 'g') AS INTEGER) END) >= 1 THEN TRY_CAST(printf('%04d-%02d-%02d', (CASE WHEN regexp_full_match(regexp_replace(substr(regexp_replace(date_inquiry, '^\s+|\s+$', '', 'g'), 7), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substr(regexp_replace(date_inquiry, '^\s+|\s+$', '', 'g'), 7), '^\s+|\s+$', '', 'g') AS INTEGER) END), (CASE WHEN regexp_full_match(regexp_replace(substr(regexp_replace(date_inquiry, '^\s+|\s+$', '', 'g'), 1, 2), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substr(regexp_replace(date_inquiry, '^\s+|\s+$', '', 'g'), 1, 2), '^\s+|\s+$', '', 'g') AS INTEGER) END), (CASE WHEN regexp_full_match(regexp_replace(substr(regexp_replace(date_inquiry, '^\s+|\s+$', '', 'g'), 4, 2), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substr(regexp_replace(date_inquiry, '^\s+|\s+$', '', 'g'), 4, 2), '^\s+|\s+$', '', 'g') AS INTEGER) END)) AS DATE) END) AS date_inquiry,
       name_member,
       telephone_area_code,
       telephone_number,
       extension,
       member_number,
       segment_code, segment_description, order_in_segment
    FROM iq_v WHERE kept
)
, ind AS (SELECT DISTINCT member_number, industry FROM partners)
SELECT strftime(iq.file_date, '%Y%m') AS file_month, ind.industry, count(*) AS inquiries
FROM iq LEFT JOIN ind ON regexp_replace(iq.member_number, '^\s+|\s+$', '', 'g') = ind.member_number
GROUP BY 1, 2
