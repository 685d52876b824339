SELECT r.business_partner_id, strftime(r.file_date, '%Y%m') AS file_month, count(*) AS reports,
       count(DISTINCT r.id) AS distinct_ids,
       CAST(sum(CASE WHEN strpos(r.file_raw_content, 'FULL') > 0 THEN 1 ELSE 0 END) AS BIGINT) AS screened,
       any_value(p.partner_name) AS partner_name, any_value(p.industry) AS industry
FROM credit_reports r LEFT JOIN partners p ON r.business_partner_id = p.business_partner_id
GROUP BY 1, 2
