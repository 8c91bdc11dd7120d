-- Submitted denominators by how often the hierarchy lists their practice, beside the reported ones.
WITH submitted AS (
    SELECT ach_date, ind_cd, sum(den) AS every, sum(den) FILTER (times IS NULL) AS dropped,
           sum(den * (times - 1)) AS repeated
    FROM unit_measures
    JOIN dim_scheme_info USING (ncd_cd)
    LEFT JOIN (SELECT gp_cd, count(*) AS times FROM build_organisation GROUP BY ALL) USING (gp_cd)
    GROUP BY ALL
)
SELECT ach_date, ind_cd, coalesce(every, 0) AS submitted_den, coalesce(dropped, 0) AS dropped_den,
       coalesce(repeated, 0) AS repeated_den, coalesce(den, 0) AS reported_den
FROM adjustment_summary
LEFT JOIN submitted USING (ach_date, ind_cd)
