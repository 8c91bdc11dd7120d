-- The networks, practices and sub-areas with a fault in the lookups.
WITH members AS (
    SELECT gp_cd FROM active_spells JOIN open_networks USING (pcn_cd)
)
SELECT 'open_network_without_members' AS finding, pcn_cd AS subject_cd
FROM open_networks ANTI JOIN active_spells USING (pcn_cd)
UNION SELECT 'open_network_without_area', pcn_cd FROM open_networks ANTI JOIN area_lookup USING (subicb_cd)
UNION SELECT 'closed_network_with_members', pcn_cd
FROM active_spells SEMI JOIN care_networks USING (pcn_cd) ANTI JOIN open_networks USING (pcn_cd)
UNION SELECT 'unknown_network_with_members', pcn_cd FROM active_spells ANTI JOIN care_networks USING (pcn_cd)
UNION SELECT 'spell_without_start', gp_cd FROM practice_spells WHERE start_rel IS NULL
UNION SELECT 'spell_ends_before_start', gp_cd FROM practice_spells WHERE end_rel < start_rel
UNION SELECT 'member_listed_repeatedly', gp_cd FROM members GROUP BY gp_cd HAVING count(*) > 1
UNION SELECT 'member_without_population', gp_cd
FROM members LEFT JOIN patient_lists USING (gp_cd) GROUP BY gp_cd HAVING (sum(pats) > 0) IS NOT TRUE
UNION SELECT 'population_from_several_extracts', gp_cd
FROM members JOIN patient_lists USING (gp_cd) GROUP BY gp_cd HAVING count(DISTINCT extract_date) > 1
UNION SELECT 'population_listed_repeatedly', gp_cd
FROM patient_lists SEMI JOIN members USING (gp_cd) GROUP BY gp_cd, extract_date, sex, age_band HAVING count(*) > 1
UNION SELECT 'sub_area_described_repeatedly', subicb_cd
FROM area_lookup GROUP BY subicb_cd HAVING count(DISTINCT (subicb_nm, icb_cd, icb_nm, reg_cd, reg_nm)) > 1
