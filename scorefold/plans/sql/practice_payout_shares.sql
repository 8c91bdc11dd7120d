-- Each network's money in the last period, divided among its members by population.
WITH members AS (
    SELECT pcn_cd, gp_cd, sum(list_size)::BIGINT AS population
    FROM build_unit_population WHERE gp_cd IS NOT NULL GROUP BY ALL
)
SELECT ach_date, pcn_cd, gp_cd, population AS list_size, list_share,
       payout * list_share AS payout, payout_proj * list_share AS payout_proj
FROM (SELECT *, coalesce(population / nullif(sum(population) OVER (PARTITION BY pcn_cd), 0), 0) AS list_share
      FROM members)
JOIN group_earnings_statement USING (pcn_cd)
