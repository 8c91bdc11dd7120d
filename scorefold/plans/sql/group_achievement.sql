-- Actual rates, with the projection where there is one.
SELECT ach_date, pcn_cd, ind_cd, submit_status, num, den, actual.p_ind_ach, p_ind_ach_proj,
       den * p_ind_ach_proj_uncapped AS num_proj, if(p_ind_ach_proj IS NULL, NULL, den) AS den_proj
FROM group_rates AS actual
LEFT JOIN audit_projection USING (ach_date, pcn_cd, ind_cd)
