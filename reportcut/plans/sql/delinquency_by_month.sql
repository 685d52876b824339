WITH scr AS (
    SELECT id, file_name, file_date, business_partner_id, loaded_at, file_raw_content,
           substr(file_raw_content, strpos(file_raw_content, 'FULL')) AS mfile
    FROM credit_reports
    WHERE strpos(file_raw_content, 'FULL') > 0
),
tc_h_TC AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'TC' AS segment_code, 'trade check' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 3 + 1 + 0 AS BIGINT), 201) AS seg
    FROM (SELECT *, string_split(mfile, 'TC ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
tc_h AS (
    SELECT * FROM tc_h_TC
),
tc_f AS (
    SELECT id AS bus_ptnr, file_date, segment_code, segment_description, order_in_segment, seg,
           substr(seg, 4, 1) AS foreign_bureau_code,
           substr(seg, 6, 1) AS account_designator_code,
           substr(seg, 7, 1) AS autodata_indicator,
           substr(seg, 9, 20) AS name_member,
           substr(seg, 30, 3) AS telephone_area_code,
           substr(seg, 34, 8) AS telephone_number,
           substr(seg, 43, 4) AS extension,
           substr(seg, 48, 10) AS member_number,
           (substr(substr(seg, 59, 7), 4, 4) || substr(substr(seg, 59, 7), 1, 2)) AS date_reported,
           (substr(substr(seg, 67, 7), 4, 4) || substr(substr(seg, 67, 7), 1, 2)) AS date_opened,
           substr(seg, 75, 5) AS high_credit,
           substr(seg, 81, 4) AS terms,
           substr(seg, 86, 5) AS balance,
           substr(seg, 92, 5) AS past_due,
           substr(seg, 98, 1) AS type_code,
           substr(seg, 99, 1) AS rate_code,
           substr(seg, 101, 2) AS day_counter_30,
           substr(seg, 104, 2) AS day_counter_60,
           substr(seg, 107, 2) AS day_counter_90,
           substr(seg, 110, 2) AS months_reviewed,
           (substr(substr(seg, 113, 7), 4, 4) || substr(substr(seg, 113, 7), 1, 2)) AS date_last_activity,
           substr(seg, 121, 15) AS account_number,
           substr(seg, 162, 1) AS previous_high_rate_1,
           (substr(substr(seg, 164, 7), 4, 4) || substr(substr(seg, 164, 7), 1, 2)) AS previous_high_date_1,
           substr(seg, 173, 1) AS previous_high_rate_2,
           (substr(substr(seg, 175, 7), 4, 4) || substr(substr(seg, 175, 7), 1, 2)) AS previous_high_date_2,
           substr(seg, 184, 1) AS previous_high_rate_3,
           (substr(substr(seg, 186, 7), 4, 4) || substr(substr(seg, 186, 7), 1, 2)) AS previous_high_date_3,
           substr(seg, 197, 2) AS narrative_code_1,
           substr(seg, 200, 2) AS narrative_code_2
    FROM tc_h
),
tc_v AS (
    SELECT *, (((autodata_indicator = '*' OR account_designator_code IN ('I','J','U')) AND ((regexp_replace(date_reported, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(date_reported, '^\s+|\s+$', '', 'g'), '[0-9]{6}')) AND ((regexp_replace(date_opened, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(date_opened, '^\s+|\s+$', '', 'g'), '[0-9]{6}')) AND ((regexp_replace(date_last_activity, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(date_last_activity, '^\s+|\s+$', '', 'g'), '[0-9]{6}')) AND ((regexp_replace(previous_high_date_1, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(previous_high_date_1, '^\s+|\s+$', '', 'g'), '[0-9]{6}')) AND ((regexp_replace(previous_high_date_2, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(previous_high_date_2, '^\s+|\s+$', '', 'g'), '[0-9]{6}')) AND ((regexp_replace(previous_high_date_3, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(previous_high_date_3, '^\s+|\s+$', '', 'g'), '[0-9]{6}'))) AND length(autodata_indicator) > 0 AND length(account_designator_code) > 0 AND length(date_reported) > 0 AND length(date_opened) > 0 AND length(date_last_activity) > 0 AND length(previous_high_date_1) > 0 AND length(previous_high_date_2) > 0 AND length(previous_high_date_3) > 0) AS kept FROM tc_f
),
tc AS (
    SELECT bus_ptnr, file_date,
       foreign_bureau_code,
       account_designator_code,
       autodata_indicator,
       name_member,
       telephone_area_code,
       telephone_number,
       extension,
       member_number,
       date_reported,
       date_opened,
       (CASE WHEN regexp_full_match(regexp_replace(high_credit, '^\s+|\s+$', '', 'g'), '\$?\s*[+-]?[0-9]+\s*[KM]?') THEN CAST(regexp_extract(regexp_replace(high_credit, '^\s+|\s+$', '', 'g'), '^\$?\s*([+-]?[0-9]+)', 1) AS BIGINT) * (CASE regexp_extract(regexp_replace(high_credit, '^\s+|\s+$', '', 'g'), '([KM])$', 1) WHEN 'K' THEN 1000 WHEN 'M' THEN 1000000 ELSE 1 END) END) AS high_credit,
       (CASE WHEN regexp_full_match(regexp_replace(terms, '^\s+|\s+$', '', 'g'), '\$?\s*[+-]?[0-9]+\s*[KM]?') THEN CAST(regexp_extract(regexp_replace(terms, '^\s+|\s+$', '', 'g'), '^\$?\s*([+-]?[0-9]+)', 1) AS BIGINT) * (CASE regexp_extract(regexp_replace(terms, '^\s+|\s+$', '', 'g'), '([KM])$', 1) WHEN 'K' THEN 1000 WHEN 'M' THEN 1000000 ELSE 1 END) END) AS terms,
       (CASE WHEN regexp_full_match(regexp_replace(balance, '^\s+|\s+$', '', 'g'), '\$?\s*[+-]?[0-9]+\s*[KM]?') THEN CAST(regexp_extract(regexp_replace(balance, '^\s+|\s+$', '', 'g'), '^\$?\s*([+-]?[0-9]+)', 1) AS BIGINT) * (CASE regexp_extract(regexp_replace(balance, '^\s+|\s+$', '', 'g'), '([KM])$', 1) WHEN 'K' THEN 1000 WHEN 'M' THEN 1000000 ELSE 1 END) END) AS balance,
       (CASE WHEN regexp_full_match(regexp_replace(past_due, '^\s+|\s+$', '', 'g'), '\$?\s*[+-]?[0-9]+\s*[KM]?') THEN CAST(regexp_extract(regexp_replace(past_due, '^\s+|\s+$', '', 'g'), '^\$?\s*([+-]?[0-9]+)', 1) AS BIGINT) * (CASE regexp_extract(regexp_replace(past_due, '^\s+|\s+$', '', 'g'), '([KM])$', 1) WHEN 'K' THEN 1000 WHEN 'M' THEN 1000000 ELSE 1 END) END) AS past_due,
       type_code,
       rate_code,
       (CASE WHEN regexp_full_match(regexp_replace(day_counter_30, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN CAST(regexp_replace(day_counter_30, '^\s+|\s+$', '', 'g') AS BIGINT) END) AS day_counter_30,
       (CASE WHEN regexp_full_match(regexp_replace(day_counter_60, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN CAST(regexp_replace(day_counter_60, '^\s+|\s+$', '', 'g') AS BIGINT) END) AS day_counter_60,
       (CASE WHEN regexp_full_match(regexp_replace(day_counter_90, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN CAST(regexp_replace(day_counter_90, '^\s+|\s+$', '', 'g') AS BIGINT) END) AS day_counter_90,
       (CASE WHEN regexp_full_match(regexp_replace(months_reviewed, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN CAST(regexp_replace(months_reviewed, '^\s+|\s+$', '', 'g') AS BIGINT) END) AS months_reviewed,
       date_last_activity,
       account_number,
       (CASE WHEN regexp_full_match(regexp_replace(previous_high_rate_1, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(previous_high_rate_1, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS previous_high_rate_1,
       previous_high_date_1,
       (CASE WHEN regexp_full_match(regexp_replace(previous_high_rate_2, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(previous_high_rate_2, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS previous_high_rate_2,
       previous_high_date_2,
       (CASE WHEN regexp_full_match(regexp_replace(previous_high_rate_3, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(previous_high_rate_3, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS previous_high_rate_3,
       previous_high_date_3,
       narrative_code_1,
       narrative_code_2,
       segment_code, segment_description, order_in_segment
    FROM tc_v WHERE kept
)
SELECT strftime(file_date, '%Y%m') AS file_month, count(*) AS trades,
       count(*) FILTER (WHERE day_counter_90 >= 1) AS trades_90,
       CAST(count(*) FILTER (WHERE day_counter_90 >= 1) AS DOUBLE) / count(*) AS share_90,
       CAST(sum(past_due) AS BIGINT) AS past_due_total
FROM tc GROUP BY 1
