WITH scr AS (
    SELECT id, file_name, file_date, business_partner_id, loaded_at, file_raw_content,
           substr(file_raw_content, strpos(file_raw_content, 'FULL')) AS mfile
    FROM credit_reports
    WHERE file_date BETWEEN DATE '2024-02-01' AND DATE '2024-02-29' AND strpos(file_raw_content, 'FULL') > 0
),
bp_h_BP AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'BP' AS segment_code, 'bankruptcy' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 3 + 1 + 0 AS BIGINT), 143) AS seg
    FROM (SELECT *, string_split(mfile, 'BP ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
bp_h AS (
    SELECT * FROM bp_h_BP
),
bp_f AS (
    SELECT id AS bus_ptnr, file_date, segment_code, segment_description, order_in_segment, seg,
           substr(seg, 4, 1) AS foreign_bureau_code,
           (substr(substr(seg, 6, 7), 4, 4) || substr(substr(seg, 6, 7), 1, 2)) AS date_filed,
           substr(seg, 14, 20) AS name_court,
           substr(seg, 53, 10) AS court_number,
           substr(seg, 64, 1) AS type_bankruptcy,
           substr(seg, 66, 1) AS how_filed,
           substr(seg, 68, 1) AS deposition_codes,
           substr(seg, 70, 6) AS amount_liability,
           substr(seg, 81, 6) AS asset_amount,
           (substr(substr(seg, 88, 7), 4, 4) || substr(substr(seg, 88, 7), 1, 2)) AS date_settled,
           substr(seg, 96, 2) AS narrative_code_1,
           substr(seg, 99, 2) AS narrative_code_2,
           substr(seg, 102, 42) AS case_number
    FROM bp_h
),
bp_v AS (
    SELECT *, ((how_filed IN ('S','J',' ') AND type_bankruptcy IN ('B','I',' ') AND ((regexp_replace(case_number, '^\s+|\s+$', '', 'g') = '') OR NOT starts_with(case_number, ' ')) AND ((regexp_replace(date_filed, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(date_filed, '^\s+|\s+$', '', 'g'), '[0-9]{6}')) AND ((regexp_replace(date_settled, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(date_settled, '^\s+|\s+$', '', 'g'), '[0-9]{6}')) AND ((regexp_replace(narrative_code_1, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(narrative_code_1, '^\s+|\s+$', '', 'g'), '\pL{2}')) AND ((regexp_replace(narrative_code_2, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(narrative_code_2, '^\s+|\s+$', '', 'g'), '\pL{2}'))) AND length(how_filed) > 0 AND length(type_bankruptcy) > 0 AND length(case_number) > 0 AND length(date_filed) > 0 AND length(date_settled) > 0 AND length(narrative_code_1) > 0 AND length(narrative_code_2) > 0) AS kept FROM bp_f
),
bp AS (
    SELECT bus_ptnr, file_date,
       foreign_bureau_code,
       date_filed,
       name_court,
       court_number,
       type_bankruptcy,
       how_filed,
       deposition_codes,
       (CASE WHEN regexp_full_match(regexp_replace(amount_liability, '^\s+|\s+$', '', 'g'), '\$?\s*[+-]?[0-9]+\s*[KM]?') THEN CAST(regexp_extract(regexp_replace(amount_liability, '^\s+|\s+$', '', 'g'), '^\$?\s*([+-]?[0-9]+)', 1) AS BIGINT) * (CASE regexp_extract(regexp_replace(amount_liability, '^\s+|\s+$', '', 'g'), '([KM])$', 1) WHEN 'K' THEN 1000 WHEN 'M' THEN 1000000 ELSE 1 END) END) AS amount_liability,
       (CASE WHEN regexp_full_match(regexp_replace(asset_amount, '^\s+|\s+$', '', 'g'), '\$?\s*[+-]?[0-9]+\s*[KM]?') THEN CAST(regexp_extract(regexp_replace(asset_amount, '^\s+|\s+$', '', 'g'), '^\$?\s*([+-]?[0-9]+)', 1) AS BIGINT) * (CASE regexp_extract(regexp_replace(asset_amount, '^\s+|\s+$', '', 'g'), '([KM])$', 1) WHEN 'K' THEN 1000 WHEN 'M' THEN 1000000 ELSE 1 END) END) AS asset_amount,
       date_settled,
       narrative_code_1,
       narrative_code_2,
       case_number,
       segment_code, segment_description, order_in_segment
    FROM bp_v WHERE kept
),
co_h_CO AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'CO' AS segment_code, 'collection' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 177) AS seg
    FROM (SELECT *, string_split(mfile, ' CO ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
co_h AS (
    SELECT * FROM co_h_CO
),
co_f AS (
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
    FROM co_h
),
co_v AS (
    SELECT *, ((type IN ('P','U',' ') AND ((regexp_replace(date_reported, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(date_reported, '^\s+|\s+$', '', 'g'), '[0-9]{6}')) AND ((regexp_replace(date_paid, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(date_paid, '^\s+|\s+$', '', 'g'), '[0-9]{6}')) AND ((regexp_replace(date_last_payment, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(date_last_payment, '^\s+|\s+$', '', 'g'), '[0-9]{6}')) AND ((regexp_replace(member_number, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(member_number, '^\s+|\s+$', '', 'g'), '[0-9]{3}\pL{2}[0-9]+')) AND ((regexp_replace(creditors_account_number_and_name, '^\s+|\s+$', '', 'g') = '') OR NOT starts_with(creditors_account_number_and_name, ' ')) AND ((regexp_replace(narrative_code_1, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(narrative_code_1, '^\s+|\s+$', '', 'g'), '\pL{2}')) AND ((regexp_replace(narrative_code_2, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(narrative_code_2, '^\s+|\s+$', '', 'g'), '\pL{2}'))) AND length(type) > 0 AND length(date_reported) > 0 AND length(date_paid) > 0 AND length(date_last_payment) > 0 AND length(member_number) > 0 AND length(creditors_account_number_and_name) > 0 AND length(narrative_code_1) > 0 AND length(narrative_code_2) > 0) AS kept FROM co_f
),
co AS (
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
    FROM co_v WHERE kept
),
li_h_LI AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'LI' AS segment_code, 'legal item' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 3 + 1 + 0 AS BIGINT), 300) AS seg
    FROM (SELECT *, string_split(mfile, 'LI ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
li_h AS (
    SELECT * FROM li_h_LI
),
li_f AS (
    SELECT id AS bus_ptnr, file_date, segment_code, segment_description, order_in_segment, seg,
           substr(seg, 4, 1) AS foreign_bureau_code,
           (substr(substr(seg, 6, 7), 4, 4) || substr(substr(seg, 6, 7), 1, 2)) AS date_filed,
           substr(seg, 14, 20) AS name_court,
           substr(seg, 53, 10) AS court_number,
           substr(seg, 64, 6) AS amount,
           substr(seg, 71, 1) AS type_code,
           (substr(substr(seg, 73, 7), 4, 4) || substr(substr(seg, 73, 7), 1, 2)) AS date_satisfied,
           substr(seg, 81, 1) AS status_code,
           substr(seg, 83, 7) AS date_verified,
           substr(seg, 91, 2) AS narrative_code_1,
           substr(seg, 94, 2) AS narrative_code_2,
           substr(seg, 97, 40) AS defendant,
           substr(seg, 138, 22) AS case_number,
           substr(seg, 161, 20) AS case_number_continued,
           substr(seg, 182, 40) AS plaintiff,
           substr(seg, 241, 60) AS laywer_name_address
    FROM li_h
),
li_v AS (
    SELECT *, (((type_code IN ('A','J','F') OR status_code IN ('D','S','T')) AND NOT contains(amount, '\') AND length(name_court) > 0 AND NOT starts_with(name_court, ' ') AND ((regexp_replace(date_filed, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(date_filed, '^\s+|\s+$', '', 'g'), '[0-9]{6}')) AND ((regexp_replace(date_satisfied, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(date_satisfied, '^\s+|\s+$', '', 'g'), '[0-9]{6}')) AND ((regexp_replace(narrative_code_1, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(narrative_code_1, '^\s+|\s+$', '', 'g'), '\pL{2}')) AND ((regexp_replace(narrative_code_2, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(narrative_code_2, '^\s+|\s+$', '', 'g'), '\pL{2}'))) AND length(type_code) > 0 AND length(status_code) > 0 AND length(amount) > 0 AND length(name_court) > 0 AND length(date_filed) > 0 AND length(date_satisfied) > 0 AND length(narrative_code_1) > 0 AND length(narrative_code_2) > 0) AS kept FROM li_f
),
li AS (
    SELECT bus_ptnr, file_date,
       foreign_bureau_code,
       date_filed,
       name_court,
       court_number,
       (CASE WHEN regexp_full_match(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '\$?\s*[+-]?[0-9]+\s*[KM]?') THEN CAST(regexp_extract(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '^\$?\s*([+-]?[0-9]+)', 1) AS BIGINT) * (CASE regexp_extract(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '([KM])$', 1) WHEN 'K' THEN 1000 WHEN 'M' THEN 1000000 ELSE 1 END) END) AS amount,
       type_code,
       date_satisfied,
       status_code,
       date_verified,
       narrative_code_1,
       narrative_code_2,
       defendant,
       case_number,
       case_number_continued,
       plaintiff,
       laywer_name_address,
       segment_code, segment_description, order_in_segment
    FROM li_v WHERE kept
),
gn_h_GN AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'GN' AS segment_code, 'garnishment' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 280) AS seg
    FROM (SELECT *, string_split(mfile, ' GN ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
gn_h AS (
    SELECT * FROM gn_h_GN
),
gn_f AS (
    SELECT id AS bus_ptnr, file_date, segment_code, segment_description, order_in_segment, seg,
           substr(seg, 4, 1) AS foreign_bureau_code,
           (substr(substr(seg, 6, 7), 4, 4) || substr(substr(seg, 6, 7), 1, 2)) AS date_reported,
           substr(seg, 14, 20) AS name_court,
           substr(seg, 47, 10) AS court_number,
           substr(seg, 58, 6) AS amount,
           (substr(substr(seg, 65, 7), 4, 4) || substr(substr(seg, 65, 7), 1, 2)) AS date_satisfied,
           (substr(substr(seg, 73, 7), 4, 4) || substr(substr(seg, 73, 7), 1, 2)) AS date_checked,
           substr(seg, 81, 2) AS narrative_code_1,
           substr(seg, 84, 2) AS narrative_code_2,
           substr(seg, 87, 42) AS case_number,
           substr(seg, 130, 30) AS plaintiff,
           substr(seg, 161, 12) AS plaintiff_continued,
           substr(seg, 174, 40) AS garnishee,
           substr(seg, 215, 66) AS defendant
    FROM gn_h
),
gn_v AS (
    SELECT *, ((((regexp_replace(date_reported, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(date_reported, '^\s+|\s+$', '', 'g'), '[0-9]{6}')) AND ((regexp_replace(date_checked, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(date_checked, '^\s+|\s+$', '', 'g'), '[0-9]{6}')) AND ((regexp_replace(date_satisfied, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(date_satisfied, '^\s+|\s+$', '', 'g'), '[0-9]{6}'))) AND length(date_reported) > 0 AND length(date_checked) > 0 AND length(date_satisfied) > 0) AS kept FROM gn_f
),
gn AS (
    SELECT bus_ptnr, file_date,
       foreign_bureau_code,
       date_reported,
       name_court,
       court_number,
       (CASE WHEN regexp_full_match(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '\$?\s*[+-]?[0-9]+\s*[KM]?') THEN CAST(regexp_extract(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '^\$?\s*([+-]?[0-9]+)', 1) AS BIGINT) * (CASE regexp_extract(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '([KM])$', 1) WHEN 'K' THEN 1000 WHEN 'M' THEN 1000000 ELSE 1 END) END) AS amount,
       date_satisfied,
       date_checked,
       narrative_code_1,
       narrative_code_2,
       case_number,
       plaintiff,
       plaintiff_continued,
       garnishee,
       defendant,
       segment_code, segment_description, order_in_segment
    FROM gn_v WHERE kept
)
, r AS (SELECT DISTINCT id, file_date FROM scr)
SELECT r.id, r.file_date,
       (SELECT count(*) FROM bp WHERE bp.bus_ptnr = r.id AND bp.file_date = r.file_date) AS bankruptcies,
       (SELECT count(*) FROM co WHERE co.bus_ptnr = r.id AND co.file_date = r.file_date) AS collections,
       (SELECT count(*) FROM li WHERE li.bus_ptnr = r.id AND li.file_date = r.file_date) AS legal_items,
       (SELECT count(*) FROM gn WHERE gn.bus_ptnr = r.id AND gn.file_date = r.file_date) AS garnishments
FROM r
