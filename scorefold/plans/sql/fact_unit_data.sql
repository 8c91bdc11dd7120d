-- Submitted cells once per hierarchy row of their practice, and the other cells once per practice.
WITH expected AS (
    SELECT gp_cd, row_number() OVER (PARTITION BY gp_cd) AS listing,
           unnest((SELECT list(cell) FROM report_cells AS cell), recursive := true)
    FROM build_organisation
)
SELECT ach_date, gp_cd, ind_cd, num, den, pca, den IS NOT NULL AS submit_status
FROM expected
LEFT JOIN (SELECT *, true AS matched FROM unit_measures) USING (ach_date, gp_cd, ncd_cd)
WHERE matched OR listing = 1
