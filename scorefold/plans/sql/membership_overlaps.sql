-- The shared days of any two spells of a practice in different networks.
SELECT DISTINCT gp_cd, one.pcn_cd AS pcn_a, other.pcn_cd AS pcn_b,
       greatest(one.start_rel, other.start_rel) AS overlap_start, least(one.end_rel, other.end_rel) AS overlap_end
FROM practice_spells AS one
JOIN practice_spells AS other USING (gp_cd)
WHERE one.pcn_cd < other.pcn_cd AND one.start_rel IS NOT NULL AND other.start_rel IS NOT NULL
  AND (overlap_end IS NULL OR overlap_start <= overlap_end)
