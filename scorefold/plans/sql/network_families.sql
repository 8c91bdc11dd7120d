-- Each network under the least network that it can reach over shared practices.
WITH RECURSIVE links AS (
    SELECT DISTINCT one.pcn_cd, other.pcn_cd AS neighbour
    FROM practice_spells AS one JOIN practice_spells AS other USING (gp_cd)
), reached(pcn_cd, origin) AS (
    SELECT pcn_cd, pcn_cd FROM (SELECT pcn_cd FROM care_networks UNION SELECT pcn_cd FROM practice_spells)
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (pcn_cd) WHERE origin < neighbour
), families AS (
    SELECT pcn_cd, min(origin) AS family_cd FROM reached GROUP BY ALL
)
SELECT *
FROM families
JOIN (SELECT family_cd, count(DISTINCT pcn_cd) AS family_networks, count(DISTINCT gp_cd) AS family_practices
      FROM families LEFT JOIN practice_spells USING (pcn_cd) GROUP BY ALL) USING (family_cd)
