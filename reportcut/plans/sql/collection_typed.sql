WITH scr AS (
    SELECT id, file_name, file_date, business_partner_id, loaded_at, file_raw_content,
           substr(file_raw_content, strpos(file_raw_content, 'FULL')) AS mfile
    FROM credit_reports
    WHERE file_date BETWEEN DATE '2024-02-01' AND DATE '2024-02-29' AND strpos(file_raw_content, 'FULL') > 0
),
t_h_CO AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'CO' AS segment_code, 'collection' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 177) AS seg
    FROM (SELECT *, string_split(mfile, ' CO ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
t_h AS (
    SELECT * FROM t_h_CO
),
t_f AS (
    SELECT id AS bus_ptnr, file_date, segment_code, segment_description, order_in_segment, seg,
           substr(seg, 4, 1) AS foreign_bureau_code,
           (substr(substr(seg, 6, 7), 4, 4) || substr(substr(seg, 6, 7), 1, 2)) AS date_reported,
           substr(seg, 14, 20) AS name_member,
           substr(seg, 53, 10) AS member_number,
           substr(seg, 64, 6) AS amount,
           substr(seg, 71, 6) AS balance,
           substr(seg, 78, 1) AS type,
           substr(seg, 81, 2) AS narrative_code_1,
           substr(seg, 84, 2) AS narrative_code_2,
           substr(seg, 87, 2) AS industry_code,
           substr(seg, 90, 1) AS reason_code,
           (substr(substr(seg, 92, 7), 4, 4) || substr(substr(seg, 92, 7), 1, 2)) AS date_paid,
           (substr(substr(seg, 100, 7), 4, 4) || substr(substr(seg, 100, 7), 1, 2)) AS date_last_payment,
           substr(seg, 108, 50) AS creditors_account_number_and_name,
           substr(seg, 161, 17) AS ledger_number
    FROM t_h
),
t_v AS (
    SELECT *, ((type IN ('P','U',' ') AND ((regexp_replace(date_reported, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(date_reported, '^\s+|\s+$', '', 'g'), '[0-9]{6}')) AND ((regexp_replace(date_paid, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(date_paid, '^\s+|\s+$', '', 'g'), '[0-9]{6}')) AND ((regexp_replace(date_last_payment, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(date_last_payment, '^\s+|\s+$', '', 'g'), '[0-9]{6}')) AND ((regexp_replace(member_number, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(member_number, '^\s+|\s+$', '', 'g'), '[0-9]{3}\pL{2}[0-9]+')) AND ((regexp_replace(creditors_account_number_and_name, '^\s+|\s+$', '', 'g') = '') OR NOT starts_with(creditors_account_number_and_name, ' ')) AND ((regexp_replace(narrative_code_1, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(narrative_code_1, '^\s+|\s+$', '', 'g'), '\pL{2}')) AND ((regexp_replace(narrative_code_2, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(narrative_code_2, '^\s+|\s+$', '', 'g'), '\pL{2}'))) AND length(type) > 0 AND length(date_reported) > 0 AND length(date_paid) > 0 AND length(date_last_payment) > 0 AND length(member_number) > 0 AND length(creditors_account_number_and_name) > 0 AND length(narrative_code_1) > 0 AND length(narrative_code_2) > 0) AS kept FROM t_f
),
t AS (
    SELECT bus_ptnr, file_date,
       foreign_bureau_code,
       date_reported,
       name_member,
       member_number,
       (CASE WHEN regexp_full_match(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '\$?\s*[+-]?[0-9]+\s*[KM]?') THEN CAST(regexp_extract(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '^\$?\s*([+-]?[0-9]+)', 1) AS BIGINT) * (CASE regexp_extract(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '([KM])$', 1) WHEN 'K' THEN 1000 WHEN 'M' THEN 1000000 ELSE 1 END) END) AS amount,
       (CASE WHEN regexp_full_match(regexp_replace(balance, '^\s+|\s+$', '', 'g'), '\$?\s*[+-]?[0-9]+\s*[KM]?') THEN CAST(regexp_extract(regexp_replace(balance, '^\s+|\s+$', '', 'g'), '^\$?\s*([+-]?[0-9]+)', 1) AS BIGINT) * (CASE regexp_extract(regexp_replace(balance, '^\s+|\s+$', '', 'g'), '([KM])$', 1) WHEN 'K' THEN 1000 WHEN 'M' THEN 1000000 ELSE 1 END) END) AS balance,
       type,
       narrative_code_1,
       narrative_code_2,
       industry_code,
       reason_code,
       date_paid,
       date_last_payment,
       creditors_account_number_and_name,
       ledger_number,
       segment_code, segment_description, order_in_segment
    FROM t_v WHERE kept
)
SELECT * FROM t
