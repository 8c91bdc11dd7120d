-- National and local ranks by rate.
SELECT ach_date, ind_cd, pcn_cd, subicb_cd, p_ind_ach,
       rank() OVER (PARTITION BY ach_date, ind_cd ORDER BY p_ind_ach DESC) AS national_rank,
       rank() OVER (PARTITION BY ach_date, ind_cd, subicb_cd ORDER BY p_ind_ach DESC) AS local_rank,
       (rank() OVER (PARTITION BY ach_date, ind_cd ORDER BY p_ind_ach) - 1)
           / count(*) OVER (PARTITION BY ach_date, ind_cd) AS share_below
FROM group_rates
JOIN care_networks USING (pcn_cd)
WHERE p_ind_ach IS NOT NULL
