-- Both projections and the chosen one, from each period in turn.
WITH uncapped AS (
    SELECT *,
           [m0_patched - m1_patched, m1_patched - m2_patched, m2_patched - m3_patched] AS changes,
           m0_patched + (3 * changes[1] + 2 * changes[2] + changes[3]) / 6 * m_to_ye AS by_trend,
           m0_patched * c_growth AS by_factor,
           CASE rule_cd WHEN 'C_GROWTH' THEN by_factor WHEN 'W_GROWTH' THEN by_trend END AS chosen
    FROM origin_imputation
    LEFT JOIN projection_rules USING (ind_cd, m_fy)
)
SELECT ach_date, pcn_cd, ind_cd, m_fy, p_ind_ach,
       m0_patched AS m0, m1_patched AS m1, m2_patched AS m2, m3_patched AS m3, m_to_ye,
       if(by_trend > 1, 1, by_trend) AS p_ind_ach_w, by_trend AS p_ind_ach_w_uncapped,
       c_growth, if(by_factor > 1, 1, by_factor) AS p_ind_ach_c, by_factor AS p_ind_ach_c_uncapped,
       rule_cd, if(chosen > 1, 1, chosen) AS p_ind_ach_proj, chosen AS p_ind_ach_proj_uncapped
FROM uncapped
