-- Practice measures summed into the networks of their own period.
WITH members AS (
    SELECT DISTINCT ach_date, pcn_cd, ncd_cd, gp_cd, num, den, pca
    FROM unit_measures
    JOIN practice_spells USING (gp_cd)
    WHERE ach_date BETWEEN start_rel AND coalesce(end_rel, ach_date)
)
SELECT ach_date, pcn_cd, ncd_cd, count(*) AS practices, sum(num) AS num, sum(den) AS den, sum(pca) AS pca
FROM members
GROUP BY ALL
