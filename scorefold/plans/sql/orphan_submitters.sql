-- Submitting practices that the hierarchy lacks.
SELECT gp_cd,
       CASE WHEN gp_cd IN (SELECT gp_cd FROM active_spells) THEN 'network_not_open'
            WHEN gp_cd IN (SELECT gp_cd FROM practice_spells) THEN 'no_active_spell'
            ELSE 'unknown_practice'
       END AS reason,
       count(*) AS cell_count, min(ach_date) AS first_period, max(ach_date) AS last_period
FROM unit_measures
ANTI JOIN build_organisation USING (gp_cd)
GROUP BY gp_cd
