-- National sums and their ratios.
SELECT *, num / nullif(den, 0) AS ach, num / nullif(den + pca, 0) AS ach_prepca, pca / nullif(den + pca, 0) AS p_pca
FROM (SELECT ach_date, ind_cd, sum(num) AS num, sum(den) AS den, sum(pca) AS pca FROM group_panel GROUP BY ALL)
