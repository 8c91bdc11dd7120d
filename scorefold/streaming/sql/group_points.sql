-- The rates and points of the panel cells that have a clean row.
SELECT ach_date, pcn_cd, ind_cd, num, den, p_ind_ach,
       if(p_ind_ach >= ut, 1, if(p_ind_ach <= lt, 0, (p_ind_ach - lt) / (ut - lt))) AS p_pts_ach
FROM group_rates
JOIN dim_scheme_info USING (ind_cd)
SEMI JOIN (SELECT * FROM unit_measures JOIN build_organisation USING (gp_cd)) USING (ach_date, pcn_cd, ncd_cd)
