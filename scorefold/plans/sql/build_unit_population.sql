-- Open networks, times their active spells, times the list rows of the practice.
SELECT (SELECT max(extract_date) FROM patient_lists) AS last_update,
       network.subicb_cd, subicb_nm, pcn_cd, pcn_nm, gp_cd, gp_nm, pats AS list_size
FROM open_networks AS network
LEFT JOIN active_spells USING (pcn_cd)
LEFT JOIN patient_lists USING (gp_cd)
