-- Every hierarchy row with every cell of the report, and what its practice submitted there.
SELECT pcn_cd, gp_cd, ach_date, ind_cd, num, den, pca
FROM (SELECT pcn_cd, gp_cd, unnest((SELECT list(cell) FROM report_cells AS cell), recursive := true)
      FROM build_organisation)
LEFT JOIN unit_measures USING (ach_date, gp_cd, ncd_cd)
