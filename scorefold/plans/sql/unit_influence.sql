-- Each network's latest rate, and the rate of its members other than one practice.
WITH cells AS (
    SELECT * FROM member_cells WHERE ach_date = (SELECT max(ach_date) FROM period_calendar)
), rest AS (
    SELECT own.ach_date, own.pcn_cd, own.gp_cd, own.ind_cd, sum(other.num) AS rest_num, sum(other.den) AS rest_den
    FROM (SELECT DISTINCT ach_date, pcn_cd, gp_cd, ind_cd FROM cells WHERE den IS NOT NULL) AS own
    LEFT JOIN cells AS other ON other.pcn_cd = own.pcn_cd AND other.ind_cd = own.ind_cd AND other.gp_cd <> own.gp_cd
    GROUP BY ALL
)
SELECT pcn_cd, gp_cd, ind_cd, p_ind_ach AS rate_with,
       CASE WHEN rest_den = 0 THEN 0 WHEN rest_num / rest_den > 1 THEN 1 ELSE rest_num / rest_den END AS rate_without,
       if(rate_with >= ut, 1, if(rate_with <= lt, 0, (rate_with - lt) / (ut - lt))) AS share_with,
       if(rate_without >= ut, 1, if(rate_without <= lt, 0, (rate_without - lt) / (ut - lt))) AS share_without
FROM rest
JOIN group_rates USING (ach_date, pcn_cd, ind_cd)
JOIN dim_scheme_info USING (ind_cd)
