-- The spells that include the latest loaded period.
SELECT gp_cd, gp_nm, pcn_cd, start_rel, end_rel
FROM practice_spells
WHERE (SELECT max(ach_date) FROM load_feed) BETWEEN start_rel AND coalesce(end_rel, 99999999)
