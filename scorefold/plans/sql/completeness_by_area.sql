-- Flagged practices per period, area and indicator.
SELECT ach_date, icb_cd, ind_cd, count(DISTINCT gp_cd) AS practices,
       count(DISTINCT gp_cd) FILTER (num_zero) AS num_zero_count,
       count(DISTINCT gp_cd) FILTER (num_null) AS num_null_count,
       count(DISTINCT gp_cd) FILTER (den_zero) AS den_zero_count,
       count(DISTINCT gp_cd) FILTER (den_null) AS den_null_count,
       count(DISTINCT gp_cd) FILTER (num + den IS NOT NULL) / count(DISTINCT gp_cd) AS complete_share
FROM fact_data_quality
JOIN dim_organisation USING (pcn_cd)
WHERE gp_cd IS NOT NULL AND ind_cd IS NOT NULL
GROUP BY ALL
