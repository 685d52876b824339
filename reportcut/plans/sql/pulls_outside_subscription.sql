SELECT r.id, r.business_partner_id, r.file_date, r.loaded_at, p.onboarded_on, p.offboarded_on
FROM credit_reports r JOIN partners p ON r.business_partner_id = p.business_partner_id
WHERE r.file_date < p.onboarded_on OR (p.offboarded_on IS NOT NULL AND r.file_date > p.offboarded_on)
