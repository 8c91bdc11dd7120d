-- The sums over each network's hierarchy rows.
SELECT ach_date, pcn_cd, ind_cd, sum(num) AS num, sum(den) AS den, sum(pca) AS pca, count(den) > 0 AS submit_status
FROM member_cells
GROUP BY ach_date, pcn_cd, ind_cd
