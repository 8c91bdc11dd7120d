-- The performance fact summed per node of the hierarchy.
WITH nodes(pcn_cd, level_nm, node_cd) AS (
    SELECT pcn_cd, 'sub_area', subicb_cd FROM dim_organisation
    UNION SELECT pcn_cd, 'area', icb_cd FROM dim_organisation
    UNION SELECT pcn_cd, 'region', reg_cd FROM dim_organisation
    UNION SELECT pcn_cd, 'national', NULL FROM dim_organisation
)
SELECT ach_date, ind_cd, level_nm, node_cd, count(*) AS networks, count(fact.den) AS submitting,
       sum(fact.num) AS num, sum(fact.den) AS den, sum(fact.num) / nullif(sum(fact.den), 0) AS pooled_rate,
       sum(payout) AS payout, sum(budget) AS budget, sum(payout_proj) AS payout_proj
FROM fact_performance AS fact
JOIN nodes USING (pcn_cd)
GROUP BY ach_date, ind_cd, level_nm, node_cd
