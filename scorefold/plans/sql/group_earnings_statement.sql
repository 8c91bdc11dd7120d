-- Each network's points and money in the last period.
SELECT pcn_cd, pcn_nm, ach_date, count(den) AS indicators_submitted,
       sum(p_pts_ach * pts) AS points_earned, sum(p_pts_ach_proj * pts) AS points_projected,
       sum(payout) AS payout, sum(payout_proj) AS payout_proj, sum(budget) AS budget
FROM latest_performance
JOIN care_networks USING (pcn_cd)
GROUP BY ALL
