WITH scr AS (
    SELECT id, file_name, file_date, business_partner_id, loaded_at, file_raw_content,
           substr(file_raw_content, strpos(file_raw_content, 'FULL')) AS mfile
    FROM credit_reports
    WHERE file_date BETWEEN DATE '2024-02-01' AND DATE '2024-02-29' AND strpos(file_raw_content, 'FULL') > 0
)
SELECT id, file_name, file_date, business_partner_id, mfile,
       substr(mfile, 1, 4) AS report_type,
       substr(mfile, 6, 12) AS customer_reference_no,
       substr(mfile, 19, 10) AS member_no,
       substr(mfile, 30, 3) AS consumer_referral_no,
       substr(mfile, 35, 1) AS ecoa_inquiry_type,
       substr(mfile, 37, 1) AS output_format_code,
       substr(mfile, 42, 1) AS hit_no_hit_designator,
       (CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(substr(regexp_replace(substr(mfile, 44, 10), '^\s+|\s+$', '', 'g'), 7), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substr(regexp_replace(substr(mfile, 44, 10), '^\s+|\s+$', '', 'g'), 7), '^\s+|\s+$', '', 'g') AS INTEGER) END) BETWEEN 1 AND 9999 AND (CASE WHEN regexp_full_match(regexp_replace(substr(regexp_replace(substr(mfile, 44, 10), '^\s+|\s+$', '', 'g'), 1, 2), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substr(regexp_replace(substr(mfile, 44, 10), '^\s+|\s+$', '', 'g'), 1, 2), '^\s+|\s+$', '', 'g') AS INTEGER) END) BETWEEN 1 AND 12 AND (CASE WHEN regexp_full_match(regexp_replace(substr(regexp_replace(substr(mfile, 44, 10), '^\s+|\s+$', '', 'g'), 4, 2), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substr(regexp_replace(substr(mfile, 44, 10), '^\s+|\s+$', '', 'g'), 4, 2), '^\s+|\s+$', '', 'g') AS INTEGER) END) >= 1 THEN TRY_CAST(printf('%04d-%02d-%02d', (CASE WHEN regexp_full_match(regexp_replace(substr(regexp_replace(substr(mfile, 44, 10), '^\s+|\s+$', '', 'g'), 7), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substr(regexp_replace(substr(mfile, 44, 10), '^\s+|\s+$', '', 'g'), 7), '^\s+|\s+$', '', 'g') AS INTEGER) END), (CASE WHEN regexp_full_match(regexp_replace(substr(regexp_replace(substr(mfile, 44, 10), '^\s+|\s+$', '', 'g'), 1, 2), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substr(regexp_replace(substr(mfile, 44, 10), '^\s+|\s+$', '', 'g'), 1, 2), '^\s+|\s+$', '', 'g') AS INTEGER) END), (CASE WHEN regexp_full_match(regexp_replace(substr(regexp_replace(substr(mfile, 44, 10), '^\s+|\s+$', '', 'g'), 4, 2), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substr(regexp_replace(substr(mfile, 44, 10), '^\s+|\s+$', '', 'g'), 4, 2), '^\s+|\s+$', '', 'g') AS INTEGER) END)) AS DATE) END) AS file_since_date,
       (CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(substr(regexp_replace(substr(mfile, 55, 10), '^\s+|\s+$', '', 'g'), 7), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substr(regexp_replace(substr(mfile, 55, 10), '^\s+|\s+$', '', 'g'), 7), '^\s+|\s+$', '', 'g') AS INTEGER) END) BETWEEN 1 AND 9999 AND (CASE WHEN regexp_full_match(regexp_replace(substr(regexp_replace(substr(mfile, 55, 10), '^\s+|\s+$', '', 'g'), 1, 2), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substr(regexp_replace(substr(mfile, 55, 10), '^\s+|\s+$', '', 'g'), 1, 2), '^\s+|\s+$', '', 'g') AS INTEGER) END) BETWEEN 1 AND 12 AND (CASE WHEN regexp_full_match(regexp_replace(substr(regexp_replace(substr(mfile, 55, 10), '^\s+|\s+$', '', 'g'), 4, 2), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substr(regexp_replace(substr(mfile, 55, 10), '^\s+|\s+$', '', 'g'), 4, 2), '^\s+|\s+$', '', 'g') AS INTEGER) END) >= 1 THEN TRY_CAST(printf('%04d-%02d-%02d', (CASE WHEN regexp_full_match(regexp_replace(substr(regexp_replace(substr(mfile, 55, 10), '^\s+|\s+$', '', 'g'), 7), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substr(regexp_replace(substr(mfile, 55, 10), '^\s+|\s+$', '', 'g'), 7), '^\s+|\s+$', '', 'g') AS INTEGER) END), (CASE WHEN regexp_full_match(regexp_replace(substr(regexp_replace(substr(mfile, 55, 10), '^\s+|\s+$', '', 'g'), 1, 2), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substr(regexp_replace(substr(mfile, 55, 10), '^\s+|\s+$', '', 'g'), 1, 2), '^\s+|\s+$', '', 'g') AS INTEGER) END), (CASE WHEN regexp_full_match(regexp_replace(substr(regexp_replace(substr(mfile, 55, 10), '^\s+|\s+$', '', 'g'), 4, 2), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substr(regexp_replace(substr(mfile, 55, 10), '^\s+|\s+$', '', 'g'), 4, 2), '^\s+|\s+$', '', 'g') AS INTEGER) END)) AS DATE) END) AS last_activity_date,
       (CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(substr(regexp_replace(substr(mfile, 66, 10), '^\s+|\s+$', '', 'g'), 7), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substr(regexp_replace(substr(mfile, 66, 10), '^\s+|\s+$', '', 'g'), 7), '^\s+|\s+$', '', 'g') AS INTEGER) END) BETWEEN 1 AND 9999 AND (CASE WHEN regexp_full_match(regexp_replace(substr(regexp_replace(substr(mfile, 66, 10), '^\s+|\s+$', '', 'g'), 1, 2), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substr(regexp_replace(substr(mfile, 66, 10), '^\s+|\s+$', '', 'g'), 1, 2), '^\s+|\s+$', '', 'g') AS INTEGER) END) BETWEEN 1 AND 12 AND (CASE WHEN regexp_full_match(regexp_replace(substr(regexp_replace(substr(mfile, 66, 10), '^\s+|\s+$', '', 'g'), 4, 2), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substr(regexp_replace(substr(mfile, 66, 10), '^\s+|\s+$', '', 'g'), 4, 2), '^\s+|\s+$', '', 'g') AS INTEGER) END) >= 1 THEN TRY_CAST(printf('%04d-%02d-%02d', (CASE WHEN regexp_full_match(regexp_replace(substr(regexp_replace(substr(mfile, 66, 10), '^\s+|\s+$', '', 'g'), 7), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substr(regexp_replace(substr(mfile, 66, 10), '^\s+|\s+$', '', 'g'), 7), '^\s+|\s+$', '', 'g') AS INTEGER) END), (CASE WHEN regexp_full_match(regexp_replace(substr(regexp_replace(substr(mfile, 66, 10), '^\s+|\s+$', '', 'g'), 1, 2), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substr(regexp_replace(substr(mfile, 66, 10), '^\s+|\s+$', '', 'g'), 1, 2), '^\s+|\s+$', '', 'g') AS INTEGER) END), (CASE WHEN regexp_full_match(regexp_replace(substr(regexp_replace(substr(mfile, 66, 10), '^\s+|\s+$', '', 'g'), 4, 2), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substr(regexp_replace(substr(mfile, 66, 10), '^\s+|\s+$', '', 'g'), 4, 2), '^\s+|\s+$', '', 'g') AS INTEGER) END)) AS DATE) END) AS this_report_date,
       substr(mfile, 81, 25) AS last_name,
       substr(mfile, 107, 15) AS first_name,
       substr(mfile, 123, 15) AS middle_name_or_initial,
       substr(mfile, 139, 2) AS suffixs,
       substr(mfile, 142, 15) AS spouses_name,
       substr(mfile, 161, 2) AS record_code_ss,
       substr(mfile, 163, 9) AS subjects_sin,
       (CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(substr(regexp_replace(substr(mfile, 173, 10), '^\s+|\s+$', '', 'g'), 7), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substr(regexp_replace(substr(mfile, 173, 10), '^\s+|\s+$', '', 'g'), 7), '^\s+|\s+$', '', 'g') AS INTEGER) END) BETWEEN 1 AND 9999 AND (CASE WHEN regexp_full_match(regexp_replace(substr(regexp_replace(substr(mfile, 173, 10), '^\s+|\s+$', '', 'g'), 1, 2), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substr(regexp_replace(substr(mfile, 173, 10), '^\s+|\s+$', '', 'g'), 1, 2), '^\s+|\s+$', '', 'g') AS INTEGER) END) BETWEEN 1 AND 12 AND (CASE WHEN regexp_full_match(regexp_replace(substr(regexp_replace(substr(mfile, 173, 10), '^\s+|\s+$', '', 'g'), 4, 2), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substr(regexp_replace(substr(mfile, 173, 10), '^\s+|\s+$', '', 'g'), 4, 2), '^\s+|\s+$', '', 'g') AS INTEGER) END) >= 1 THEN TRY_CAST(printf('%04d-%02d-%02d', (CASE WHEN regexp_full_match(regexp_replace(substr(regexp_replace(substr(mfile, 173, 10), '^\s+|\s+$', '', 'g'), 7), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substr(regexp_replace(substr(mfile, 173, 10), '^\s+|\s+$', '', 'g'), 7), '^\s+|\s+$', '', 'g') AS INTEGER) END), (CASE WHEN regexp_full_match(regexp_replace(substr(regexp_replace(substr(mfile, 173, 10), '^\s+|\s+$', '', 'g'), 1, 2), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substr(regexp_replace(substr(mfile, 173, 10), '^\s+|\s+$', '', 'g'), 1, 2), '^\s+|\s+$', '', 'g') AS INTEGER) END), (CASE WHEN regexp_full_match(regexp_replace(substr(regexp_replace(substr(mfile, 173, 10), '^\s+|\s+$', '', 'g'), 4, 2), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substr(regexp_replace(substr(mfile, 173, 10), '^\s+|\s+$', '', 'g'), 4, 2), '^\s+|\s+$', '', 'g') AS INTEGER) END)) AS DATE) END) AS subjects_birth_age_date,
       substr(mfile, 191, 2) AS record_code_so,
       substr(mfile, 203, 3) AS total_no_of_inquiries,
       substr(mfile, 209, 1) AS warning_message,
       substr(mfile, 211, 1) AS alert_indicator_flag,
       substr(mfile, 241, 62) AS segment_counter,
       substr(mfile, 313, 2) AS alert_flag,
       substr(mfile, 316, 1) AS deposit_flag,
       substr(mfile, 318, 1) AS safescan_byte_1,
       substr(mfile, 319, 1) AS safescan_is_byte_2
FROM scr
