-- Gaps belong to one streak if the same number of submissions precedes them.
WITH cells AS (
    SELECT *, sum(submit_status::INTEGER) OVER (PARTITION BY gp_cd, ind_cd ORDER BY ach_date) AS submissions_so_far
    FROM (SELECT DISTINCT ach_date, gp_cd, ind_cd, submit_status FROM fact_unit_data WHERE gp_cd IS NOT NULL)
)
SELECT gp_cd, ind_cd, min(ach_date) AS first_period, max(ach_date) AS last_period, count(*) AS period_count,
       max(m_past) = 0 AS ongoing
FROM cells
JOIN period_calendar USING (ach_date)
WHERE NOT submit_status
GROUP BY gp_cd, ind_cd, submissions_so_far
HAVING count(*) >= 2
