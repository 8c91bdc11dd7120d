-- Each payout against the one before it in the fiscal year, with the change split by its cause.
WITH cells AS (
    SELECT ach_date, pcn_cd, ind_cd, fy, p_pts_ach, prev_adj, payout, pts * pt_val * list_adj AS sized_value
    FROM fact_performance JOIN dim_scheme_info USING (ind_cd)
)
SELECT now.ach_date, now.pcn_cd, now.ind_cd, earlier.ach_date AS prior_date,
       coalesce(now.payout, 0) - coalesce(earlier.payout, 0) AS payout_change,
       if(now.payout + earlier.payout IS NULL, payout_change, 0) AS from_submission,
       coalesce((now.p_pts_ach - earlier.p_pts_ach) * earlier.prev_adj * now.sized_value, 0) AS from_points,
       payout_change - from_submission - from_points AS from_prevalence
FROM cells AS now
ASOF JOIN cells AS earlier
       ON earlier.pcn_cd = now.pcn_cd AND earlier.ind_cd = now.ind_cd AND earlier.fy = now.fy
      AND now.ach_date > earlier.ach_date
