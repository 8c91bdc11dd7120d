-- Projected shares and payouts under shifted thresholds.
WITH shifted AS (
    SELECT *, lt + shift_points / 100 AS low, ut + shift_points / 100 AS high,
           if(p_ind_ach_proj >= high, 1, if(p_ind_ach_proj <= low, 0, (p_ind_ach_proj - low) / (high - low))) AS earned
    FROM (SELECT *, unnest(range(-10, 11))::INTEGER AS shift_points FROM latest_performance)
    WHERE p_ind_ach_proj IS NOT NULL
)
SELECT ind_cd, shift_points, count(*) AS networks, avg(earned) AS mean_share,
       sum(earned * pts * list_adj * prev_adj * pt_val) AS payout_proj
FROM shifted
GROUP BY ALL
