-- Accepted rows with each of their map rows, of any type, under today's codes.
SELECT ach_date, org_code, coalesce(new_code, ind_code) AS ind_code, measure_type, fix_type, amount, submit_date
FROM accepted_submissions
JOIN (SELECT *, measure_label AS field_name FROM measure_map) USING (ind_code, field_name)
LEFT JOIN (VALUES ('NCD005', 'NCD120'), ('NCD112', 'NCD123')) AS renamed(ind_code, new_code) USING (ind_code)
WHERE field_name <> 'Inscope bookings' AND (new_code IS NULL OR ach_date <= 20230331)
