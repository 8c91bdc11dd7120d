-- Rates, points and money.
WITH scored AS (
    SELECT ach_date, pcn_cd, ind_cd, num, den, pca, p_ind_ach, p_ind_ach_proj, num_proj, den_proj, fy, lt, ut,
           if(p_ind_ach >= ut, 1, if(p_ind_ach <= lt, 0, (p_ind_ach - lt) / (ut - lt))) AS p_pts_ach,
           if(p_ind_ach_proj >= ut, 1, if(p_ind_ach_proj <= lt, 0, (p_ind_ach_proj - lt) / (ut - lt)))
               AS p_pts_ach_proj,
           pcn_list, nat_avg_list, pcn_prev, nat_avg_prev, list_adj, prev_adj,
           pts * pt_val * list_adj * prev_adj AS full_value
    FROM payout_adjustments
    JOIN group_achievement USING (ach_date, pcn_cd, ind_cd)
    JOIN (SELECT ach_date, pcn_cd, ind_cd, pca FROM group_panel) USING (ach_date, pcn_cd, ind_cd)
    JOIN period_calendar USING (ach_date)
    JOIN dim_scheme_info USING (ind_cd)
)
SELECT * EXCLUDE (full_value),
       p_pts_ach * full_value AS payout, 0.9 * full_value AS budget, p_pts_ach_proj * full_value AS payout_proj,
       CASE WHEN p_pts_ach IS NULL THEN -1
            WHEN p_pts_ach = 0 THEN 0
            ELSE 1 + len([edge FOR edge IN range(1, 10) IF edge / 10 <= p_pts_ach]) END::INTEGER
           AS p_ind_pts_bin
FROM scored
