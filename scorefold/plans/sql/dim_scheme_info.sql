-- The scheme's parameters under their report names.
SELECT pcg_cd AS ind_cd, ncd_cd, ind_area, ind_desc, ind_type, ind_lt AS lt, ind_ut AS ut, pts, pt_val, budget_2324
FROM scheme_info
