-- The pooled rate of the submitting networks.
SELECT ach_date, ind_cd, count(den) AS submitting,
       sum(num) FILTER (submit_status) / nullif(sum(den), 0) AS national_rate
FROM group_panel
GROUP BY ALL
