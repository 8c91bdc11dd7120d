-- The least-squares line from last year's rate in the same month to its final rate, applied to the latest period.
WITH latest AS (
    SELECT * FROM group_rates QUALIFY ach_date = max(ach_date) OVER ()
), pairs AS (
    SELECT ind_cd, earlier.p_ind_ach AS x, final.p_ind_ach AS y
    FROM group_rates AS earlier JOIN group_rates AS final USING (pcn_cd, ind_cd)
    WHERE earlier.ach_date // 100 = (SELECT max(ach_date) // 100 - 100 FROM latest) AND final.ach_date = 20230331
      AND x + y IS NOT NULL
), fits AS (
    SELECT ind_cd, count(*) AS n, if(count(DISTINCT x) = 1, avg(y), regr_intercept(y, x)) AS intercept,
           if(count(DISTINCT x) = 1, 0, regr_slope(y, x)) AS slope
    FROM pairs
    GROUP BY ALL
)
SELECT pcn_cd, ind_cd, p_ind_ach AS current_rate, coalesce(n, 0) AS training_pairs, intercept, slope,
       if(n > 0, least(intercept + slope * p_ind_ach, 1), NULL) AS forecast_rate
FROM latest
LEFT JOIN fits USING (ind_cd)
WHERE p_ind_ach IS NOT NULL
