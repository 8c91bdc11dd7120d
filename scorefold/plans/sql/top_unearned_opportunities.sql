-- The ten largest amounts still to earn in each area.
WITH candidates AS (
    SELECT pcn_cd, ind_cd, (1 - p_pts_ach) * pts * list_adj * prev_adj * pt_val AS unearned,
           ut * den - num AS cases_short
    FROM latest_performance
    WHERE den > 0 AND list_adj > 0 AND prev_adj > 0 AND p_pts_ach < 1
)
SELECT icb_cd,
       row_number() OVER (PARTITION BY icb_cd ORDER BY round(unearned, 2) DESC, pcn_cd, ind_cd)::INTEGER AS place_no,
       pcn_cd, ind_cd, unearned, cases_short
FROM candidates
JOIN (SELECT DISTINCT pcn_cd, icb_cd FROM dim_organisation) USING (pcn_cd)
QUALIFY place_no <= 10
