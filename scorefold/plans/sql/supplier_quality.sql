-- Missing and zero denominators per supplier.
WITH named AS (
    SELECT DISTINCT gp_cd, lower(trim(supplier_nm, ' ')) AS name FROM system_suppliers WHERE name <> ''
)
SELECT ach_date, coalesce(name, 'unknown') AS supplier_key, ind_cd, count(*) AS practices,
       count(*) FILTER (status = 'missing') AS den_null_count, count(*) FILTER (status = 'zero') AS den_zero_count,
       1 - count(den) / count(*) AS missing_share
FROM practice_statuses
LEFT JOIN named USING (gp_cd)
GROUP BY ALL
