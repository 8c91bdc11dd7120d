-- The errors of each method from each origin against the rates of March 2023.
WITH forecasts AS (
    SELECT ach_date AS origin_date, pcn_cd, ind_cd, unnest(['trend', 'factor', 'chosen']) AS method_nm,
           unnest([p_ind_ach_w, p_ind_ach_c, p_ind_ach_proj]) AS forecast
    FROM origin_projection
    WHERE ach_date BETWEEN 20220831 AND 20230228
)
SELECT origin_date, ind_cd, method_nm, count(*) AS networks,
       avg(forecast - p_ind_ach) AS mean_error, avg(abs(forecast - p_ind_ach)) AS mean_abs_error
FROM forecasts
JOIN group_rates USING (pcn_cd, ind_cd)
WHERE ach_date = 20230331 AND forecast - p_ind_ach IS NOT NULL
GROUP BY ALL
