-- The practice measures that are incomplete or implausible.
SELECT ach_date, gp_cd, ncd_cd,
       CASE WHEN den IS NULL THEN 'den_null' WHEN den = 0 THEN 'den_zero'
            WHEN num IS NULL THEN 'num_null' WHEN num > den THEN 'num_above_den' END AS alert_kind,
       num, den
FROM unit_measures
WHERE alert_kind IS NOT NULL
