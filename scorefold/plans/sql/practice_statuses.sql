-- The denominator of each current practice and indicator in the latest two periods.
SELECT DISTINCT gp_cd, ind_cd, ach_date, m_past, den,
       CASE WHEN den <> 0 THEN 'reported' WHEN den = 0 THEN 'zero' ELSE 'missing' END AS status
FROM fact_data_quality
WHERE gp_cd IS NOT NULL AND ind_cd IS NOT NULL
