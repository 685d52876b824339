WITH scr AS (
    SELECT id, file_name, file_date, business_partner_id, loaded_at, file_raw_content,
           substr(file_raw_content, strpos(file_raw_content, 'FULL')) AS mfile
    FROM credit_reports
    WHERE strpos(file_raw_content, 'FULL') > 0
),
t0_h_CA AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'CA' AS segment_code, 'current address' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 119) AS seg
    FROM (SELECT *, string_split(mfile, ' CA ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
t0_h_FA AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'FA' AS segment_code, 'former address' AS segment_description, 1 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 119) AS seg
    FROM (SELECT *, string_split(mfile, ' FA ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
t0_h_F2 AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'F2' AS segment_code, 'former address' AS segment_description, 2 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 119) AS seg
    FROM (SELECT *, string_split(mfile, ' F2 ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
t0_h AS (
    SELECT * FROM t0_h_CA
    UNION ALL SELECT * FROM t0_h_FA
    UNION ALL SELECT * FROM t0_h_F2
),
t0_f AS (
    SELECT id AS bus_ptnr, file_date, segment_code, segment_description, order_in_segment, seg,
           substr(seg, 4, 10) AS street_number,
           substr(seg, 15, 26) AS street_name_direction_apartment,
           substr(seg, 81, 20) AS city,
           substr(seg, 102, 2) AS province,
           substr(seg, 105, 6) AS postal_code,
           (substr(substr(seg, 112, 7), 4, 4) || substr(substr(seg, 112, 7), 1, 2)) AS residence_since,
           substr(seg, 119, 1) AS indicator_code
    FROM t0_h
),
t0_v AS (
    SELECT *, ((length(regexp_replace(city, '^\s+|\s+$', '', 'g')) <= 4 AND length(regexp_replace(province, '^\s+|\s+$', '', 'g')) = 2 AND length(regexp_replace(postal_code, '^\s+|\s+$', '', 'g')) = 6 AND ((regexp_replace(residence_since, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(residence_since, '^\s+|\s+$', '', 'g'), '[0-9]{6}'))) AND length(city) > 0 AND length(province) > 0 AND length(postal_code) > 0 AND length(residence_since) > 0) AS kept FROM t0_f
),
t0 AS (
    SELECT bus_ptnr, file_date,
       street_number,
       street_name_direction_apartment,
       city,
       province,
       postal_code,
       residence_since,
       indicator_code,
       segment_code, segment_description, order_in_segment
    FROM t0_v WHERE kept
),
t1_h_AK AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'AK' AS segment_code, 'also known as' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 97) AS seg
    FROM (SELECT *, string_split(mfile, ' AK ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
t1_h_FN AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'FN' AS segment_code, 'also known as' AS segment_description, 1 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 3 + 1 + 0 AS BIGINT), 97) AS seg
    FROM (SELECT *, string_split(mfile, 'FN ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
t1_h AS (
    SELECT * FROM t1_h_AK
    UNION ALL SELECT * FROM t1_h_FN
),
t1_f AS (
    SELECT id AS bus_ptnr, file_date, segment_code, segment_description, order_in_segment, seg,
           substr(seg, 4, 25) AS last_name,
           substr(seg, 30, 15) AS first_name,
           substr(seg, 46, 15) AS middle_name_initial,
           substr(seg, 62, 2) AS suffix,
           substr(seg, 81, 15) AS spouse_name,
           substr(seg, 97, 1) AS legal_name_change
    FROM t1_h
),
t1_v AS (
    SELECT *, ((((regexp_replace(last_name, '^\s+|\s+$', '', 'g') = '') OR (NOT starts_with(last_name, ' ') AND NOT regexp_matches(last_name, '[/*0-9]'))) AND ((regexp_replace(first_name, '^\s+|\s+$', '', 'g') = '') OR (NOT starts_with(first_name, ' ') AND NOT regexp_matches(first_name, '[/*0-9]'))) AND ((regexp_replace(middle_name_initial, '^\s+|\s+$', '', 'g') = '') OR (NOT starts_with(middle_name_initial, ' ') AND NOT regexp_matches(middle_name_initial, '[/*0-9]'))) AND ((regexp_replace(spouse_name, '^\s+|\s+$', '', 'g') = '') OR (NOT starts_with(spouse_name, ' ') AND NOT regexp_matches(spouse_name, '[/*0-9]'))) AND suffix IN ('SR','JR','1 ','2 ','3 ','4 ','XX','  ','') AND legal_name_change IN ('L',' ')) AND length(last_name) > 0 AND length(first_name) > 0 AND length(middle_name_initial) > 0 AND length(spouse_name) > 0 AND length(suffix) > 0 AND length(legal_name_change) > 0) AS kept FROM t1_f
),
t1 AS (
    SELECT bus_ptnr, file_date,
       last_name,
       first_name,
       middle_name_initial,
       suffix,
       spouse_name,
       legal_name_change,
       segment_code, segment_description, order_in_segment
    FROM t1_v WHERE kept
),
t2_h_DT AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'DT' AS segment_code, 'death' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 3 + 1 + 0 AS BIGINT), 10) AS seg
    FROM (SELECT *, string_split(mfile, 'DT ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
t2_h AS (
    SELECT * FROM t2_h_DT
),
t2_f AS (
    SELECT id AS bus_ptnr, file_date, segment_code, segment_description, order_in_segment, seg,
           (substr(substr(seg, 4, 7), 4, 4) || substr(substr(seg, 4, 7), 1, 2)) AS subject_death_date
    FROM t2_h
),
t2_v AS (
    SELECT *, ((((regexp_replace(subject_death_date, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(subject_death_date, '^\s+|\s+$', '', 'g'), '[0-9]{6}')) AND NOT (regexp_replace(subject_death_date, '^\s+|\s+$', '', 'g') = '')) AND length(subject_death_date) > 0) AS kept FROM t2_f
),
t2 AS (
    SELECT bus_ptnr, file_date,
       subject_death_date,
       segment_code, segment_description, order_in_segment
    FROM t2_v WHERE kept
),
t3_h_ES AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'ES' AS segment_code, 'current employment situation' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 3 + 1 + 0 AS BIGINT), 126) AS seg
    FROM (SELECT *, string_split(mfile, 'ES ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
t3_h_EF AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'EF' AS segment_code, 'former employment situation' AS segment_description, 1 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 126) AS seg
    FROM (SELECT *, string_split(mfile, ' EF ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
t3_h_E2 AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'E2' AS segment_code, 'former employment situation' AS segment_description, 2 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 126) AS seg
    FROM (SELECT *, string_split(mfile, ' E2 ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
t3_h AS (
    SELECT * FROM t3_h_ES
    UNION ALL SELECT * FROM t3_h_EF
    UNION ALL SELECT * FROM t3_h_E2
),
t3_f AS (
    SELECT id AS bus_ptnr, file_date, segment_code, segment_description, order_in_segment, seg,
           substr(seg, 4, 34) AS occupation,
           substr(seg, 39, 34) AS employer,
           substr(seg, 81, 8) AS city_of_employment,
           substr(seg, 90, 2) AS province_of_employment,
           (substr(substr(seg, 93, 7), 4, 4) || substr(substr(seg, 93, 7), 1, 2)) AS date_employed,
           (substr(substr(seg, 101, 7), 4, 4) || substr(substr(seg, 101, 7), 1, 2)) AS date_verified,
           substr(seg, 109, 1) AS verification_status,
           substr(seg, 111, 8) AS salary,
           (substr(substr(seg, 120, 7), 4, 4) || substr(substr(seg, 120, 7), 1, 2)) AS date_left
    FROM t3_h
),
t3_v AS (
    SELECT *, ((((regexp_replace(date_employed, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(date_employed, '^\s+|\s+$', '', 'g'), '[0-9]{6}')) AND ((regexp_replace(date_verified, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(date_verified, '^\s+|\s+$', '', 'g'), '[0-9]{6}')) AND ((regexp_replace(date_left, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(date_left, '^\s+|\s+$', '', 'g'), '[0-9]{6}')) AND ((regexp_replace(city_of_employment, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(city_of_employment, '^\s+|\s+$', '', 'g'), '\pL+')) AND ((regexp_replace(province_of_employment, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(province_of_employment, '^\s+|\s+$', '', 'g'), '\pL+')) AND contains(salary, '$')) AND length(date_employed) > 0 AND length(date_verified) > 0 AND length(date_left) > 0 AND length(city_of_employment) > 0 AND length(province_of_employment) > 0 AND length(salary) > 0) AS kept FROM t3_f
),
t3 AS (
    SELECT bus_ptnr, file_date,
       occupation,
       segment_code, segment_description, order_in_segment
    FROM t3_v WHERE kept
),
t4_h_OI AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'OI' AS segment_code, 'other income' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 68) AS seg
    FROM (SELECT *, string_split(mfile, ' OI ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
t4_h AS (
    SELECT * FROM t4_h_OI
),
t4_f AS (
    SELECT id AS bus_ptnr, file_date, segment_code, segment_description, order_in_segment, seg,
           (substr(substr(seg, 4, 7), 4, 4) || substr(substr(seg, 4, 7), 1, 2)) AS date_reported,
           substr(seg, 12, 6) AS income_amount,
           substr(seg, 19, 40) AS income_source,
           (substr(substr(seg, 60, 7), 4, 4) || substr(substr(seg, 60, 7), 1, 2)) AS date_verified,
           substr(seg, 68, 1) AS verification_status
    FROM t4_h
),
t4_v AS (
    SELECT *, ((((regexp_replace(date_reported, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(date_reported, '^\s+|\s+$', '', 'g'), '[0-9]{6}')) AND ((regexp_replace(date_verified, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(date_verified, '^\s+|\s+$', '', 'g'), '[0-9]{6}'))) AND length(date_reported) > 0 AND length(date_verified) > 0) AS kept FROM t4_f
),
t4 AS (
    SELECT bus_ptnr, file_date,
       date_reported,
       (CASE WHEN regexp_full_match(regexp_replace(income_amount, '^\s+|\s+$', '', 'g'), '\$?\s*[+-]?[0-9]+\s*[KM]?') THEN CAST(regexp_extract(regexp_replace(income_amount, '^\s+|\s+$', '', 'g'), '^\$?\s*([+-]?[0-9]+)', 1) AS BIGINT) * (CASE regexp_extract(regexp_replace(income_amount, '^\s+|\s+$', '', 'g'), '([KM])$', 1) WHEN 'K' THEN 1000 WHEN 'M' THEN 1000000 ELSE 1 END) END) AS income_amount,
       income_source,
       date_verified,
       verification_status,
       segment_code, segment_description, order_in_segment
    FROM t4_v WHERE kept
),
t5_h_BP AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'BP' AS segment_code, 'bankruptcy' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 3 + 1 + 0 AS BIGINT), 143) AS seg
    FROM (SELECT *, string_split(mfile, 'BP ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
t5_h AS (
    SELECT * FROM t5_h_BP
),
t5_f AS (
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
    FROM t5_h
),
t5_v AS (
    SELECT *, ((how_filed IN ('S','J',' ') AND type_bankruptcy IN ('B','I',' ') AND ((regexp_replace(case_number, '^\s+|\s+$', '', 'g') = '') OR NOT starts_with(case_number, ' ')) AND ((regexp_replace(date_filed, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(date_filed, '^\s+|\s+$', '', 'g'), '[0-9]{6}')) AND ((regexp_replace(date_settled, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(date_settled, '^\s+|\s+$', '', 'g'), '[0-9]{6}')) AND ((regexp_replace(narrative_code_1, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(narrative_code_1, '^\s+|\s+$', '', 'g'), '\pL{2}')) AND ((regexp_replace(narrative_code_2, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(narrative_code_2, '^\s+|\s+$', '', 'g'), '\pL{2}'))) AND length(how_filed) > 0 AND length(type_bankruptcy) > 0 AND length(case_number) > 0 AND length(date_filed) > 0 AND length(date_settled) > 0 AND length(narrative_code_1) > 0 AND length(narrative_code_2) > 0) AS kept FROM t5_f
),
t5 AS (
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
    FROM t5_v WHERE kept
),
t6_h_CO AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'CO' AS segment_code, 'collection' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 177) AS seg
    FROM (SELECT *, string_split(mfile, ' CO ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
t6_h AS (
    SELECT * FROM t6_h_CO
),
t6_f AS (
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
    FROM t6_h
),
t6_v AS (
    SELECT *, ((type IN ('P','U',' ') AND ((regexp_replace(date_reported, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(date_reported, '^\s+|\s+$', '', 'g'), '[0-9]{6}')) AND ((regexp_replace(date_paid, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(date_paid, '^\s+|\s+$', '', 'g'), '[0-9]{6}')) AND ((regexp_replace(date_last_payment, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(date_last_payment, '^\s+|\s+$', '', 'g'), '[0-9]{6}')) AND ((regexp_replace(member_number, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(member_number, '^\s+|\s+$', '', 'g'), '[0-9]{3}\pL{2}[0-9]+')) AND ((regexp_replace(creditors_account_number_and_name, '^\s+|\s+$', '', 'g') = '') OR NOT starts_with(creditors_account_number_and_name, ' ')) AND ((regexp_replace(narrative_code_1, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(narrative_code_1, '^\s+|\s+$', '', 'g'), '\pL{2}')) AND ((regexp_replace(narrative_code_2, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(narrative_code_2, '^\s+|\s+$', '', 'g'), '\pL{2}'))) AND length(type) > 0 AND length(date_reported) > 0 AND length(date_paid) > 0 AND length(date_last_payment) > 0 AND length(member_number) > 0 AND length(creditors_account_number_and_name) > 0 AND length(narrative_code_1) > 0 AND length(narrative_code_2) > 0) AS kept FROM t6_f
),
t6 AS (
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
    FROM t6_v WHERE kept
),
t7_h_FM AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'FM' AS segment_code, 'secured loan' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 3 + 1 + 0 AS BIGINT), 140) AS seg
    FROM (SELECT *, string_split(mfile, 'FM ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
t7_h AS (
    SELECT * FROM t7_h_FM
),
t7_f AS (
    SELECT id AS bus_ptnr, file_date, segment_code, segment_description, order_in_segment, seg,
           substr(seg, 4, 1) AS foreign_bureau_code,
           (substr(substr(seg, 6, 7), 4, 4) || substr(substr(seg, 6, 7), 1, 2)) AS date_filed,
           substr(seg, 14, 20) AS name_court,
           substr(seg, 53, 10) AS court_number,
           substr(seg, 64, 2) AS industry_code,
           (substr(substr(seg, 67, 7), 4, 4) || substr(substr(seg, 67, 7), 1, 2)) AS maturity_date,
           substr(seg, 74, 3) AS narrative_code_1,
           substr(seg, 78, 2) AS narrative_code_2,
           regexp_replace(substr(seg, 81, 60), '^\s+', '') AS creditors_name_address_amount
    FROM t7_h
),
t7_v AS (
    SELECT *, ((((regexp_replace(industry_code, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(industry_code, '^\s+|\s+$', '', 'g'), '\pL{2}')) AND ((regexp_replace(narrative_code_1, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(narrative_code_1, '^\s+|\s+$', '', 'g'), '\pL{2}')) AND ((regexp_replace(narrative_code_2, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(narrative_code_2, '^\s+|\s+$', '', 'g'), '\pL{2}')) AND ((regexp_replace(date_filed, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(date_filed, '^\s+|\s+$', '', 'g'), '[0-9]{6}')) AND ((regexp_replace(maturity_date, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(maturity_date, '^\s+|\s+$', '', 'g'), '[0-9]{6}')) AND (creditors_name_address_amount = '' OR regexp_matches(creditors_name_address_amount, '^[0-9]'))) AND length(industry_code) > 0 AND length(narrative_code_1) > 0 AND length(narrative_code_2) > 0 AND length(date_filed) > 0 AND length(maturity_date) > 0 AND length(substr(seg, 81, 60)) > 0) AS kept FROM t7_f
),
t7 AS (
    SELECT bus_ptnr, file_date,
       foreign_bureau_code,
       date_filed,
       name_court,
       court_number,
       industry_code,
       maturity_date,
       narrative_code_1,
       narrative_code_2,
       creditors_name_address_amount,
       segment_code, segment_description, order_in_segment
    FROM t7_v WHERE kept
),
t8_h_LI AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'LI' AS segment_code, 'legal item' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 3 + 1 + 0 AS BIGINT), 300) AS seg
    FROM (SELECT *, string_split(mfile, 'LI ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
t8_h AS (
    SELECT * FROM t8_h_LI
),
t8_f AS (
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
    FROM t8_h
),
t8_v AS (
    SELECT *, (((type_code IN ('A','J','F') OR status_code IN ('D','S','T')) AND NOT contains(amount, '\') AND length(name_court) > 0 AND NOT starts_with(name_court, ' ') AND ((regexp_replace(date_filed, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(date_filed, '^\s+|\s+$', '', 'g'), '[0-9]{6}')) AND ((regexp_replace(date_satisfied, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(date_satisfied, '^\s+|\s+$', '', 'g'), '[0-9]{6}')) AND ((regexp_replace(narrative_code_1, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(narrative_code_1, '^\s+|\s+$', '', 'g'), '\pL{2}')) AND ((regexp_replace(narrative_code_2, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(narrative_code_2, '^\s+|\s+$', '', 'g'), '\pL{2}'))) AND length(type_code) > 0 AND length(status_code) > 0 AND length(amount) > 0 AND length(name_court) > 0 AND length(date_filed) > 0 AND length(date_satisfied) > 0 AND length(narrative_code_1) > 0 AND length(narrative_code_2) > 0) AS kept FROM t8_f
),
t8 AS (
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
    FROM t8_v WHERE kept
),
t9_h_MI AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'MI' AS segment_code, 'marital item' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 200) AS seg
    FROM (SELECT *, string_split(mfile, ' MI ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
t9_h AS (
    SELECT * FROM t9_h_MI
),
t9_f AS (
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
    FROM t9_h
),
t9_v AS (
    SELECT *, ((((regexp_replace(date_reported, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(date_reported, '^\s+|\s+$', '', 'g'), '[0-9]{6}')) AND ((regexp_replace(date_verified, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(date_verified, '^\s+|\s+$', '', 'g'), '[0-9]{6}')) AND ((regexp_replace(member_number, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(member_number, '^\s+|\s+$', '', 'g'), '[0-9]{3}\pL{2}[0-9]+')) AND action_code IN ('S',' ')) AND length(date_reported) > 0 AND length(date_verified) > 0 AND length(member_number) > 0 AND length(action_code) > 0) AS kept FROM t9_f
),
t9 AS (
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
    FROM t9_v WHERE kept
),
t10_h_GN AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'GN' AS segment_code, 'garnishment' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 280) AS seg
    FROM (SELECT *, string_split(mfile, ' GN ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
t10_h AS (
    SELECT * FROM t10_h_GN
),
t10_f AS (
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
    FROM t10_h
),
t10_v AS (
    SELECT *, ((((regexp_replace(date_reported, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(date_reported, '^\s+|\s+$', '', 'g'), '[0-9]{6}')) AND ((regexp_replace(date_checked, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(date_checked, '^\s+|\s+$', '', 'g'), '[0-9]{6}')) AND ((regexp_replace(date_satisfied, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(date_satisfied, '^\s+|\s+$', '', 'g'), '[0-9]{6}'))) AND length(date_reported) > 0 AND length(date_checked) > 0 AND length(date_satisfied) > 0) AS kept FROM t10_f
),
t10 AS (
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
    FROM t10_v WHERE kept
),
t11_h_TC AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'TC' AS segment_code, 'trade check' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 3 + 1 + 0 AS BIGINT), 201) AS seg
    FROM (SELECT *, string_split(mfile, 'TC ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
t11_h AS (
    SELECT * FROM t11_h_TC
),
t11_f AS (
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
    FROM t11_h
),
t11_v AS (
    SELECT *, (((autodata_indicator = '*' OR account_designator_code IN ('I','J','U')) AND ((regexp_replace(date_reported, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(date_reported, '^\s+|\s+$', '', 'g'), '[0-9]{6}')) AND ((regexp_replace(date_opened, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(date_opened, '^\s+|\s+$', '', 'g'), '[0-9]{6}')) AND ((regexp_replace(date_last_activity, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(date_last_activity, '^\s+|\s+$', '', 'g'), '[0-9]{6}')) AND ((regexp_replace(previous_high_date_1, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(previous_high_date_1, '^\s+|\s+$', '', 'g'), '[0-9]{6}')) AND ((regexp_replace(previous_high_date_2, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(previous_high_date_2, '^\s+|\s+$', '', 'g'), '[0-9]{6}')) AND ((regexp_replace(previous_high_date_3, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(previous_high_date_3, '^\s+|\s+$', '', 'g'), '[0-9]{6}'))) AND length(autodata_indicator) > 0 AND length(account_designator_code) > 0 AND length(date_reported) > 0 AND length(date_opened) > 0 AND length(date_last_activity) > 0 AND length(previous_high_date_1) > 0 AND length(previous_high_date_2) > 0 AND length(previous_high_date_3) > 0) AS kept FROM t11_f
),
t11 AS (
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
    FROM t11_v WHERE kept
),
t12_h_CS AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'CS' AS segment_code, 'chequing and saving' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 134) AS seg
    FROM (SELECT *, string_split(mfile, ' CS ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
t12_h AS (
    SELECT * FROM t12_h_CS
),
t12_f AS (
    SELECT id AS bus_ptnr, file_date, segment_code, segment_description, order_in_segment, seg,
           substr(seg, 4, 1) AS foreign_bureau_code,
           (substr(substr(seg, 6, 7), 4, 4) || substr(substr(seg, 6, 7), 1, 2)) AS date_reported,
           substr(seg, 14, 20) AS name_member,
           substr(seg, 35, 3) AS telephone_area_code,
           substr(seg, 39, 8) AS telephone_number,
           substr(seg, 48, 4) AS extension,
           substr(seg, 53, 10) AS member_number,
           (substr(substr(seg, 64, 7), 4, 4) || substr(substr(seg, 64, 7), 1, 2)) AS date_opened,
           substr(seg, 81, 15) AS amount,
           substr(seg, 97, 1) AS type_account,
           substr(seg, 99, 2) AS narrative_code_1,
           substr(seg, 102, 1) AS status_code,
           substr(seg, 104, 15) AS nsf_information,
           substr(seg, 120, 15) AS account_number
    FROM t12_h
),
t12_v AS (
    SELECT *, ((((regexp_replace(member_number, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(member_number, '^\s+|\s+$', '', 'g'), '[0-9]{3}\pL{2}[0-9]+')) AND contains('ABCDEFGHIJKLMNOPQSTUVWXY ', type_account) AND contains('ABCDQTUXZ ', status_code) AND ((regexp_replace(date_reported, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(date_reported, '^\s+|\s+$', '', 'g'), '[0-9]{6}')) AND ((regexp_replace(date_opened, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(date_opened, '^\s+|\s+$', '', 'g'), '[0-9]{6}')) AND ((regexp_replace(narrative_code_1, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(narrative_code_1, '^\s+|\s+$', '', 'g'), '\pL{2}'))) AND length(member_number) > 0 AND length(type_account) > 0 AND length(status_code) > 0 AND length(date_reported) > 0 AND length(date_opened) > 0 AND length(narrative_code_1) > 0) AS kept FROM t12_f
),
t12 AS (
    SELECT bus_ptnr, file_date,
       foreign_bureau_code,
       date_reported,
       name_member,
       telephone_area_code,
       telephone_number,
       extension,
       member_number,
       date_opened,
       amount,
       type_account,
       narrative_code_1,
       status_code,
       nsf_information,
       account_number,
       segment_code, segment_description, order_in_segment
    FROM t12_v WHERE kept
),
t13_h_FI AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'FI' AS segment_code, 'foreign bureau inquries' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 53) AS seg
    FROM (SELECT *, string_split(mfile, ' FI ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
t13_h AS (
    SELECT * FROM t13_h_FI
),
t13_f AS (
    SELECT id AS bus_ptnr, file_date, segment_code, segment_description, order_in_segment, seg,
           substr(seg, 4, 10) AS date_inquiry,
           substr(seg, 15, 18) AS city_narrative,
           substr(seg, 34, 20) AS province_narrative
    FROM t13_h
),
t13_v AS (
    SELECT *, ((TRUE) AND TRUE) AS kept FROM t13_f
),
t13 AS (
    SELECT bus_ptnr, file_date,
       (CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(substr(regexp_replace(date_inquiry, '^\s+|\s+$', '', 'g'), 7), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substr(regexp_replace(date_inquiry, '^\s+|\s+$', '', 'g'), 7), '^\s+|\s+$', '', 'g') AS INTEGER) END) BETWEEN 1 AND 9999 AND (CASE WHEN regexp_full_match(regexp_replace(substr(regexp_replace(date_inquiry, '^\s+|\s+$', '', 'g'), 1, 2), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substr(regexp_replace(date_inquiry, '^\s+|\s+$', '', 'g'), 1, 2), '^\s+|\s+$', '', 'g') AS INTEGER) END) BETWEEN 1 AND 12 AND (CASE WHEN regexp_full_match(regexp_replace(substr(regexp_replace(date_inquiry, '^\s+|\s+$', '', 'g'), 4, 2), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substr(regexp_replace(date_inquiry, '^\s+|\s+$', '', 'g'), 4, 2), '^\s+|\s+$', '', 'g') AS INTEGER) END) >= 1 THEN TRY_CAST(printf('%04d-%02d-%02d', (CASE WHEN regexp_full_match(regexp_replace(substr(regexp_replace(date_inquiry, '^\s+|\s+$', '', 'g'), 7), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substr(regexp_replace(date_inquiry, '^\s+|\s+$', '', 'g'), 7), '^\s+|\s+$', '', 'g') AS INTEGER) END), (CASE WHEN regexp_full_match(regexp_replace(substr(regexp_replace(date_inquiry, '^\s+|\s+$', '', 'g'), 1, 2), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substr(regexp_replace(date_inquiry, '^\s+|\s+$', '', 'g'), 1, 2), '^\s+|\s+$', '', 'g') AS INTEGER) END), (CASE WHEN regexp_full_match(regexp_replace(substr(regexp_replace(date_inquiry, '^\s+|\s+$', '', 'g'), 4, 2), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substr(regexp_replace(date_inquiry, '^\s+|\s+$', '', 'g'), 4, 2), '^\s+|\s+$', '', 'g') AS INTEGER) END)) AS DATE) END) AS date_inquiry,
       city_narrative,
       province_narrative,
       segment_code, segment_description, order_in_segment
    FROM t13_v WHERE kept
),
t14_h_IQ AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'IQ' AS segment_code, 'inquries' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 63) AS seg
    FROM (SELECT *, string_split(mfile, ' IQ ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
t14_h AS (
    SELECT * FROM t14_h_IQ
),
t14_f AS (
    SELECT id AS bus_ptnr, file_date, segment_code, segment_description, order_in_segment, seg,
           substr(seg, 4, 10) AS date_inquiry,
           substr(seg, 15, 20) AS name_member,
           substr(seg, 36, 3) AS telephone_area_code,
           substr(seg, 40, 8) AS telephone_number,
           substr(seg, 49, 4) AS extension,
           substr(seg, 54, 10) AS member_number
    FROM t14_h
),
t14_v AS (
    SELECT *, ((((regexp_replace(member_number, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(member_number, '^\s+|\s+$', '', 'g'), '[0-9]{3}\pL{2}[0-9]+'))) AND length(member_number) > 0) AS kept FROM t14_f
),
t14 AS (
    SELECT bus_ptnr, file_date,
       (CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(substr(regexp_replace(date_inquiry, '^\s+|\s+$', '', 'g'), 7), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substr(regexp_replace(date_inquiry, '^\s+|\s+$', '', 'g'), 7), '^\s+|\s+$', '', 'g') AS INTEGER) END) BETWEEN 1 AND 9999 AND (CASE WHEN regexp_full_match(regexp_replace(substr(regexp_replace(date_inquiry, '^\s+|\s+$', '', 'g'), 1, 2), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substr(regexp_replace(date_inquiry, '^\s+|\s+$', '', 'g'), 1, 2), '^\s+|\s+$', '', 'g') AS INTEGER) END) BETWEEN 1 AND 12 AND (CASE WHEN regexp_full_match(regexp_replace(substr(regexp_replace(date_inquiry, '^\s+|\s+$', '', 'g'), 4, 2), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substr(regexp_replace(date_inquiry, '^\s+|\s+$', '', 'g'), 4, 2), '^\s+|\s+$', '', 'g') AS INTEGER) END) >= 1 THEN TRY_CAST(printf('%04d-%02d-%02d', (CASE WHEN regexp_full_match(regexp_replace(substr(regexp_replace(date_inquiry, '^\s+|\s+$', '', 'g'), 7), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substr(regexp_replace(date_inquiry, '^\s+|\s+$', '', 'g'), 7), '^\s+|\s+$', '', 'g') AS INTEGER) END), (CASE WHEN regexp_full_match(regexp_replace(substr(regexp_replace(date_inquiry, '^\s+|\s+$', '', 'g'), 1, 2), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substr(regexp_replace(date_inquiry, '^\s+|\s+$', '', 'g'), 1, 2), '^\s+|\s+$', '', 'g') AS INTEGER) END), (CASE WHEN regexp_full_match(regexp_replace(substr(regexp_replace(date_inquiry, '^\s+|\s+$', '', 'g'), 4, 2), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substr(regexp_replace(date_inquiry, '^\s+|\s+$', '', 'g'), 4, 2), '^\s+|\s+$', '', 'g') AS INTEGER) END)) AS DATE) END) AS date_inquiry,
       name_member,
       telephone_area_code,
       telephone_number,
       extension,
       member_number,
       segment_code, segment_description, order_in_segment
    FROM t14_v WHERE kept
),
t15_h_LO AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'LO' AS segment_code, 'local or special service' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 62) AS seg
    FROM (SELECT *, string_split(mfile, ' LO ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
t15_h AS (
    SELECT * FROM t15_h_LO
),
t15_f AS (
    SELECT id AS bus_ptnr, file_date, segment_code, segment_description, order_in_segment, seg,
           (substr(substr(seg, 4, 7), 4, 4) || substr(substr(seg, 4, 7), 1, 2)) AS date_reported,
           substr(seg, 12, 20) AS name_member,
           substr(seg, 33, 3) AS telephone_area_code,
           substr(seg, 37, 8) AS telephone_number,
           substr(seg, 46, 4) AS extension,
           substr(seg, 51, 10) AS member_number,
           substr(seg, 62, 1) AS type_code
    FROM t15_h
),
t15_v AS (
    SELECT *, ((((regexp_replace(date_reported, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(date_reported, '^\s+|\s+$', '', 'g'), '[0-9]{6}')) AND ((regexp_replace(member_number, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(member_number, '^\s+|\s+$', '', 'g'), '[0-9]{3}\pL{2}[0-9]+'))) AND length(date_reported) > 0 AND length(member_number) > 0) AS kept FROM t15_f
),
t15 AS (
    SELECT bus_ptnr, file_date,
       date_reported,
       name_member,
       telephone_area_code,
       telephone_number,
       extension,
       member_number,
       type_code,
       segment_code, segment_description, order_in_segment
    FROM t15_v WHERE kept
),
t16_h_CD AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'CD' AS segment_code, 'consumer declaration' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 428) AS seg
    FROM (SELECT *, string_split(mfile, ' CD ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
t16_h AS (
    SELECT * FROM t16_h_CD
),
t16_f AS (
    SELECT id AS bus_ptnr, file_date, segment_code, segment_description, order_in_segment, seg,
           (substr(substr(seg, 4, 7), 4, 4) || substr(substr(seg, 4, 7), 1, 2)) AS date_reported,
           (substr(substr(seg, 12, 7), 4, 4) || substr(substr(seg, 12, 7), 1, 2)) AS date_purged,
           substr(seg, 20, 60) AS declaration,
           substr(seg, 81, 78) AS declaration_continued_1,
           substr(seg, 161, 78) AS declaration_continued_2,
           substr(seg, 241, 78) AS declaration_continued_3,
           substr(seg, 321, 78) AS declaration_continued_4,
           substr(seg, 401, 28) AS declaration_continued_end
    FROM t16_h
),
t16_v AS (
    SELECT *, ((((regexp_replace(date_reported, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(date_reported, '^\s+|\s+$', '', 'g'), '[0-9]{6}')) AND ((regexp_replace(date_purged, '^\s+|\s+$', '', 'g') = '') OR regexp_full_match(regexp_replace(date_purged, '^\s+|\s+$', '', 'g'), '[0-9]{6}'))) AND length(date_reported) > 0 AND length(date_purged) > 0) AS kept FROM t16_f
),
t16 AS (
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
    FROM t16_v WHERE kept
),
t17_h_BS AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'BS' AS segment_code, 'bureau score' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 79) AS seg
    FROM (SELECT *, string_split(mfile, ' BS ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
t17_h AS (
    SELECT * FROM t17_h_BS
),
t17_f AS (
    SELECT id AS bus_ptnr, file_date, segment_code, segment_description, order_in_segment, seg,
           substr(seg, 4, 5) AS product_score,
           substr(seg, 10, 2) AS first_reason_code,
           substr(seg, 13, 2) AS second_reason_code,
           substr(seg, 16, 2) AS third_reason_code,
           substr(seg, 19, 2) AS fourth_reason_code,
           substr(seg, 22, 1) AS reject_message_code,
           substr(seg, 27, 2) AS reserved,
           substr(seg, 78, 2) AS product_identifier
    FROM t17_h
),
t17_v AS (
    SELECT *, ((regexp_full_match(regexp_replace(product_score, '^\s+|\s+$', '', 'g'), '[0-9]+') OR regexp_full_match(product_score, '[+-][0-9]+\s*')) AND length(product_score) > 0) AS kept FROM t17_f
),
t17 AS (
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
    FROM t17_v WHERE kept
),
v AS (
    SELECT 'address' AS target_table, bus_ptnr, file_date, segment_code, order_in_segment, seg AS segment_text, kept FROM t0_v
    UNION ALL SELECT 'name' AS target_table, bus_ptnr, file_date, segment_code, order_in_segment, seg AS segment_text, kept FROM t1_v
    UNION ALL SELECT 'death' AS target_table, bus_ptnr, file_date, segment_code, order_in_segment, seg AS segment_text, kept FROM t2_v
    UNION ALL SELECT 'employment' AS target_table, bus_ptnr, file_date, segment_code, order_in_segment, seg AS segment_text, kept FROM t3_v
    UNION ALL SELECT 'other_income' AS target_table, bus_ptnr, file_date, segment_code, order_in_segment, seg AS segment_text, kept FROM t4_v
    UNION ALL SELECT 'bankruptcy' AS target_table, bus_ptnr, file_date, segment_code, order_in_segment, seg AS segment_text, kept FROM t5_v
    UNION ALL SELECT 'collection' AS target_table, bus_ptnr, file_date, segment_code, order_in_segment, seg AS segment_text, kept FROM t6_v
    UNION ALL SELECT 'secured_loan' AS target_table, bus_ptnr, file_date, segment_code, order_in_segment, seg AS segment_text, kept FROM t7_v
    UNION ALL SELECT 'legal_item' AS target_table, bus_ptnr, file_date, segment_code, order_in_segment, seg AS segment_text, kept FROM t8_v
    UNION ALL SELECT 'marital_item' AS target_table, bus_ptnr, file_date, segment_code, order_in_segment, seg AS segment_text, kept FROM t9_v
    UNION ALL SELECT 'garnishment' AS target_table, bus_ptnr, file_date, segment_code, order_in_segment, seg AS segment_text, kept FROM t10_v
    UNION ALL SELECT 'trade_check' AS target_table, bus_ptnr, file_date, segment_code, order_in_segment, seg AS segment_text, kept FROM t11_v
    UNION ALL SELECT 'chequing_saving' AS target_table, bus_ptnr, file_date, segment_code, order_in_segment, seg AS segment_text, kept FROM t12_v
    UNION ALL SELECT 'foreign_bureau' AS target_table, bus_ptnr, file_date, segment_code, order_in_segment, seg AS segment_text, kept FROM t13_v
    UNION ALL SELECT 'inquries' AS target_table, bus_ptnr, file_date, segment_code, order_in_segment, seg AS segment_text, kept FROM t14_v
    UNION ALL SELECT 'locate_special_service' AS target_table, bus_ptnr, file_date, segment_code, order_in_segment, seg AS segment_text, kept FROM t15_v
    UNION ALL SELECT 'consumer_declaration' AS target_table, bus_ptnr, file_date, segment_code, order_in_segment, seg AS segment_text, kept FROM t16_v
    UNION ALL SELECT 'bureau_score' AS target_table, bus_ptnr, file_date, segment_code, order_in_segment, seg AS segment_text, kept FROM t17_v
)
, months AS (SELECT DISTINCT strftime(file_date, '%Y%m') AS file_month FROM scr),
tabs AS (SELECT * FROM (VALUES ('address'), ('name'), ('death'), ('employment'), ('other_income'), ('bankruptcy'), ('collection'), ('secured_loan'), ('legal_item'), ('marital_item'), ('garnishment'), ('trade_check'), ('chequing_saving'), ('foreign_bureau'), ('inquries'), ('locate_special_service'), ('consumer_declaration'), ('bureau_score')) AS x(target_table)),
c AS (
    SELECT strftime(file_date, '%Y%m') AS file_month, target_table, count(*) AS candidates, count(*) FILTER (WHERE kept) AS kept
    FROM v GROUP BY 1, 2
)
SELECT m.file_month, t.target_table, coalesce(c.candidates, 0) AS candidates, coalesce(c.kept, 0) AS kept,
       coalesce(c.candidates, 0) - coalesce(c.kept, 0) AS rejected
FROM months m CROSS JOIN tabs t LEFT JOIN c ON c.file_month = m.file_month AND c.target_table = t.target_table
