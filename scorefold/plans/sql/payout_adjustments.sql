-- Population and prevalence relative to the nation, wherever anyone submitted.
WITH compared AS (
    SELECT ach_date, pcn_cd, ind_cd, pcn_list, (SELECT avg(pcn_list) FROM group_population) AS nat_avg_list,
           if(den > 0 AND pcn_list > 0, den / pcn_list, nat_avg_prev) AS pcn_prev, nat_avg_prev
    FROM group_panel
    JOIN benchmark_prevalence USING (ach_date, ind_cd)
    LEFT JOIN (SELECT pcn_cd, pcn_list FROM group_population) USING (pcn_cd)
)
SELECT *,
       if(pcn_list > 0 AND nat_avg_list > 0, pcn_list / nat_avg_list, 0) AS list_adj,
       if(pcn_prev > 0 AND nat_avg_prev > 0, pcn_prev / nat_avg_prev, 0) AS prev_adj
FROM compared
