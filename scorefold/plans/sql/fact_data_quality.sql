-- Every hierarchy row with the latest two periods and the indicators observed in them.
WITH recent AS (
    SELECT ach_date, m_past FROM period_calendar WHERE m_past > -2
), cells AS (
    SELECT ncd_cd, unnest((SELECT list(recent) FROM recent), recursive := true)
    FROM (SELECT DISTINCT ncd_cd FROM unit_measures JOIN recent USING (ach_date))
)
SELECT pcn_cd, pcn_nm, gp_cd, gp_nm, ind_cd, m_past, ach_date, num, den, pca,
       (num = 0) IS TRUE AS num_zero, num IS NULL AS num_null, (den = 0) IS TRUE AS den_zero, den IS NULL AS den_null
FROM (SELECT *, unnest((SELECT list(cells) FROM cells), recursive := true) FROM build_organisation)
LEFT JOIN unit_measures USING (ach_date, gp_cd, ncd_cd)
LEFT JOIN dim_scheme_info USING (ncd_cd)
