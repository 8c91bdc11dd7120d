-- The distinct hierarchy rows without the practice.
SELECT DISTINCT * EXCLUDE (gp_cd, gp_nm) FROM build_organisation
