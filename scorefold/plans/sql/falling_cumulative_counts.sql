-- Numerators below the one before them in the fiscal year.
WITH counts AS (
    SELECT ach_date, gp_cd, ncd_cd, fy, num FROM unit_measures JOIN period_calendar USING (ach_date)
    WHERE num IS NOT NULL
)
SELECT now.ach_date, now.gp_cd, now.ncd_cd, now.num,
       earlier.ach_date AS prior_date, earlier.num AS prior_num, earlier.num - now.num AS num_drop
FROM counts AS now
ASOF JOIN counts AS earlier
       ON earlier.gp_cd = now.gp_cd AND earlier.ncd_cd = now.ncd_cd AND earlier.fy = now.fy
      AND now.ach_date > earlier.ach_date
WHERE num_drop > 0.000001
