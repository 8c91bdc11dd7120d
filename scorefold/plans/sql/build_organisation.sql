-- Open networks, times their active spells, times the entries of their sub-area.
WITH entries AS (
    SELECT reg_cd, reg_nm, icb_cd, icb_nm, subicb_cd FROM area_lookup
    GROUP BY reg_cd, reg_nm, icb_cd, icb_nm, subicb_cd, subicb_nm
)
SELECT (SELECT max(start_rel) FROM practice_spells) AS last_update,
       reg_cd, reg_nm, icb_cd, icb_nm, subicb_cd, subicb_nm, pcn_cd, pcn_nm, gp_cd, gp_nm
FROM open_networks
LEFT JOIN entries USING (subicb_cd)
LEFT JOIN active_spells USING (pcn_cd)
