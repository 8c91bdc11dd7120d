-- Eligible cases per head over the submitting networks.
SELECT ach_date, ind_cd, sum(den) / nullif(sum(pcn_list), 0) AS nat_avg_prev
FROM group_panel
LEFT JOIN group_population USING (pcn_cd)
WHERE submit_status
GROUP BY ALL
