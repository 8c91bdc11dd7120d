-- Successors followed step by step. A walk with more steps than there are successors is in a loop.
WITH RECURSIVE closed AS (
    SELECT pcn_cd,
           strftime(try_strptime(close_date::VARCHAR, '%Y%m%d') + INTERVAL 1 DAY, '%Y%m%d') AS next_day,
           length(close_date::VARCHAR) = 8 AS is_full_date
    FROM care_networks
    WHERE close_date IS NOT NULL
), successors AS (
    SELECT closed.pcn_cd, joined.pcn_cd AS successor_cd
    FROM closed
    JOIN practice_spells AS former ON former.pcn_cd = closed.pcn_cd
    JOIN practice_spells AS joined ON joined.gp_cd = former.gp_cd AND joined.start_rel::VARCHAR = next_day
    WHERE is_full_date AND joined.pcn_cd <> closed.pcn_cd
    GROUP BY closed.pcn_cd, joined.pcn_cd
    QUALIFY row_number() OVER (PARTITION BY closed.pcn_cd ORDER BY count(DISTINCT joined.gp_cd) DESC, joined.pcn_cd) = 1
), walks(origin, pcn_cd, hop_count) AS (
    SELECT pcn_cd, pcn_cd, 0 FROM closed
    UNION ALL
    SELECT origin, successor_cd, hop_count + 1 FROM walks JOIN successors USING (pcn_cd)
    WHERE hop_count <= (SELECT count(*) FROM successors)
), ends AS (
    SELECT * FROM walks ANTI JOIN successors USING (pcn_cd)
)
SELECT pcn_cd, successor_cd, final_cd, hop_count
FROM closed
LEFT JOIN successors USING (pcn_cd)
LEFT JOIN ends AS arrival(pcn_cd, final_cd, hop_count) USING (pcn_cd)
