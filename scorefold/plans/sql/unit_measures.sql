-- The sum of each type per period, practice and source code.
SELECT ach_date, org_code AS gp_cd, ind_code AS ncd_cd,
       sum(amount) FILTER (measure_type = 'NUM') AS num,
       sum(amount) FILTER (measure_type = 'DEN') AS den,
       sum(amount) FILTER (measure_type = 'PCA') AS pca
FROM clean_submissions
GROUP BY ALL
