WITH scr AS (
    SELECT id, file_name, file_date, business_partner_id, loaded_at, file_raw_content,
           substr(file_raw_content, strpos(file_raw_content, 'FULL')) AS mfile
    FROM credit_reports
    WHERE file_date BETWEEN DATE '2024-02-01' AND DATE '2024-02-29' AND strpos(file_raw_content, 'FULL') > 0
),
h_CA AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'CA' AS segment_code, 'current address' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 119) AS seg
    FROM (SELECT *, string_split(mfile, ' CA ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
h_FA AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'FA' AS segment_code, 'former address' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 119) AS seg
    FROM (SELECT *, string_split(mfile, ' FA ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
h_F2 AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'F2' AS segment_code, 'former address' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 119) AS seg
    FROM (SELECT *, string_split(mfile, ' F2 ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
h_AK AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'AK' AS segment_code, 'also known as' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 97) AS seg
    FROM (SELECT *, string_split(mfile, ' AK ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
h_FN AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'FN' AS segment_code, 'also known as' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 3 + 1 + 0 AS BIGINT), 97) AS seg
    FROM (SELECT *, string_split(mfile, 'FN ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
h_DT AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'DT' AS segment_code, 'death' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 3 + 1 + 0 AS BIGINT), 10) AS seg
    FROM (SELECT *, string_split(mfile, 'DT ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
h_ES AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'ES' AS segment_code, 'current employment situation' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 3 + 1 + 0 AS BIGINT), 126) AS seg
    FROM (SELECT *, string_split(mfile, 'ES ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
h_EF AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'EF' AS segment_code, 'former employment situation' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 126) AS seg
    FROM (SELECT *, string_split(mfile, ' EF ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
h_E2 AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'E2' AS segment_code, 'former employment situation' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 126) AS seg
    FROM (SELECT *, string_split(mfile, ' E2 ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
h_OI AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'OI' AS segment_code, 'other income' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 68) AS seg
    FROM (SELECT *, string_split(mfile, ' OI ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
h_BP AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'BP' AS segment_code, 'bankruptcy' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 3 + 1 + 0 AS BIGINT), 143) AS seg
    FROM (SELECT *, string_split(mfile, 'BP ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
h_CO AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'CO' AS segment_code, 'collection' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 177) AS seg
    FROM (SELECT *, string_split(mfile, ' CO ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
h_FM AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'FM' AS segment_code, 'secured loan' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 3 + 1 + 0 AS BIGINT), 140) AS seg
    FROM (SELECT *, string_split(mfile, 'FM ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
h_LI AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'LI' AS segment_code, 'legal item' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 3 + 1 + 0 AS BIGINT), 300) AS seg
    FROM (SELECT *, string_split(mfile, 'LI ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
h_FO AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'FO' AS segment_code, 'foreclosure' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 67) AS seg
    FROM (SELECT *, string_split(mfile, ' FO ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
h_NR AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'NR' AS segment_code, 'non-responsibility' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 20) AS seg
    FROM (SELECT *, string_split(mfile, ' NR ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
h_MI AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'MI' AS segment_code, 'marital item' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 200) AS seg
    FROM (SELECT *, string_split(mfile, ' MI ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
h_TL AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'TL' AS segment_code, 'tax lien' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 136) AS seg
    FROM (SELECT *, string_split(mfile, ' TL ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
h_FC AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'FC' AS segment_code, 'financial counselor' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 54) AS seg
    FROM (SELECT *, string_split(mfile, ' FC ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
h_GN AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'GN' AS segment_code, 'garnishment' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 280) AS seg
    FROM (SELECT *, string_split(mfile, ' GN ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
h_TC AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'TC' AS segment_code, 'trade check' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 3 + 1 + 0 AS BIGINT), 201) AS seg
    FROM (SELECT *, string_split(mfile, 'TC ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
h_NT AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'NT' AS segment_code, 'non-member trade check' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 93) AS seg
    FROM (SELECT *, string_split(mfile, ' NT ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
h_CS AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'CS' AS segment_code, 'chequing and saving' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 134) AS seg
    FROM (SELECT *, string_split(mfile, ' CS ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
h_FB AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'FB' AS segment_code, 'foreign bureau' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 72) AS seg
    FROM (SELECT *, string_split(mfile, ' FB ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
h_FI AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'FI' AS segment_code, 'foreign bureau inquries' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 53) AS seg
    FROM (SELECT *, string_split(mfile, ' FI ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
h_LO AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'LO' AS segment_code, 'local or special service' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 62) AS seg
    FROM (SELECT *, string_split(mfile, ' LO ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
h_IQ AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'IQ' AS segment_code, 'inquries' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 63) AS seg
    FROM (SELECT *, string_split(mfile, ' IQ ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
h_CD AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'CD' AS segment_code, 'consumer declaration' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 428) AS seg
    FROM (SELECT *, string_split(mfile, ' CD ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
),
h_BS AS (
    SELECT s.id, s.file_date, s.business_partner_id, s.loaded_at, s.file_raw_content,
           'BS' AS segment_code, 'bureau score' AS segment_description, 0 AS code_rank,
           CAST(r.i AS BIGINT) AS order_in_segment,
           substr(s.mfile, CAST(list_sum(list_transform(s.parts[1:r.i], lambda p: length(p))) + (r.i - 1) * 4 + 1 + 1 AS BIGINT), 79) AS seg
    FROM (SELECT *, string_split(mfile, ' BS ') AS parts FROM scr) AS s, unnest(range(1, len(s.parts))) AS r(i)
)
SELECT id AS bus_ptnr, file_date, segment_code, order_in_segment, seg AS segment_text FROM h_CA
UNION ALL
SELECT id AS bus_ptnr, file_date, segment_code, order_in_segment, seg AS segment_text FROM h_FA
UNION ALL
SELECT id AS bus_ptnr, file_date, segment_code, order_in_segment, seg AS segment_text FROM h_F2
UNION ALL
SELECT id AS bus_ptnr, file_date, segment_code, order_in_segment, seg AS segment_text FROM h_AK
UNION ALL
SELECT id AS bus_ptnr, file_date, segment_code, order_in_segment, seg AS segment_text FROM h_FN
UNION ALL
SELECT id AS bus_ptnr, file_date, segment_code, order_in_segment, seg AS segment_text FROM h_DT
UNION ALL
SELECT id AS bus_ptnr, file_date, segment_code, order_in_segment, seg AS segment_text FROM h_ES
UNION ALL
SELECT id AS bus_ptnr, file_date, segment_code, order_in_segment, seg AS segment_text FROM h_EF
UNION ALL
SELECT id AS bus_ptnr, file_date, segment_code, order_in_segment, seg AS segment_text FROM h_E2
UNION ALL
SELECT id AS bus_ptnr, file_date, segment_code, order_in_segment, seg AS segment_text FROM h_OI
UNION ALL
SELECT id AS bus_ptnr, file_date, segment_code, order_in_segment, seg AS segment_text FROM h_BP
UNION ALL
SELECT id AS bus_ptnr, file_date, segment_code, order_in_segment, seg AS segment_text FROM h_CO
UNION ALL
SELECT id AS bus_ptnr, file_date, segment_code, order_in_segment, seg AS segment_text FROM h_FM
UNION ALL
SELECT id AS bus_ptnr, file_date, segment_code, order_in_segment, seg AS segment_text FROM h_LI
UNION ALL
SELECT id AS bus_ptnr, file_date, segment_code, order_in_segment, seg AS segment_text FROM h_FO
UNION ALL
SELECT id AS bus_ptnr, file_date, segment_code, order_in_segment, seg AS segment_text FROM h_NR
UNION ALL
SELECT id AS bus_ptnr, file_date, segment_code, order_in_segment, seg AS segment_text FROM h_MI
UNION ALL
SELECT id AS bus_ptnr, file_date, segment_code, order_in_segment, seg AS segment_text FROM h_TL
UNION ALL
SELECT id AS bus_ptnr, file_date, segment_code, order_in_segment, seg AS segment_text FROM h_FC
UNION ALL
SELECT id AS bus_ptnr, file_date, segment_code, order_in_segment, seg AS segment_text FROM h_GN
UNION ALL
SELECT id AS bus_ptnr, file_date, segment_code, order_in_segment, seg AS segment_text FROM h_TC
UNION ALL
SELECT id AS bus_ptnr, file_date, segment_code, order_in_segment, seg AS segment_text FROM h_NT
UNION ALL
SELECT id AS bus_ptnr, file_date, segment_code, order_in_segment, seg AS segment_text FROM h_CS
UNION ALL
SELECT id AS bus_ptnr, file_date, segment_code, order_in_segment, seg AS segment_text FROM h_FB
UNION ALL
SELECT id AS bus_ptnr, file_date, segment_code, order_in_segment, seg AS segment_text FROM h_FI
UNION ALL
SELECT id AS bus_ptnr, file_date, segment_code, order_in_segment, seg AS segment_text FROM h_LO
UNION ALL
SELECT id AS bus_ptnr, file_date, segment_code, order_in_segment, seg AS segment_text FROM h_IQ
UNION ALL
SELECT id AS bus_ptnr, file_date, segment_code, order_in_segment, seg AS segment_text FROM h_CD
UNION ALL
SELECT id AS bus_ptnr, file_date, segment_code, order_in_segment, seg AS segment_text FROM h_BS
