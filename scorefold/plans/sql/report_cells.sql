-- Every observed period with every indicator of the scheme.
SELECT unnest((SELECT list(ach_date) FROM period_calendar)) AS ach_date, ncd_cd, pcg_cd AS ind_cd
FROM scheme_info
