-- Clean rows and amounts per type, by the map as it is and with its fixes.
WITH sides AS (
    SELECT ach_date, ind_code, measure_type, amount, false AS fixed FROM mapped_submissions
    UNION ALL
    SELECT ach_date, ind_code, coalesce(fix_type, measure_type), amount, true FROM mapped_submissions
)
SELECT ach_date, ind_code AS ncd_cd, measure_type,
       count(*) FILTER (NOT fixed) AS rows_before, count(*) FILTER (fixed) AS rows_after,
       sum(amount) FILTER (NOT fixed) AS amount_before, sum(amount) FILTER (fixed) AS amount_after
FROM sides
WHERE measure_type IN ('NUM', 'DEN', 'PCA')
GROUP BY ALL
