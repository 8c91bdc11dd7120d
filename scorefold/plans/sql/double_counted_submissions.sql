-- Values with both a newest version and another automatic row.
WITH kinds AS (
    SELECT ach_date, org_code, ind_code, field_name, (last_submission = 'Y') IS TRUE AS is_current,
           count(*) AS row_count, sum(amount) AS amount
    FROM accepted_submissions
    GROUP BY ALL
)
SELECT ach_date, org_code, ind_code, field_name, newest.row_count AS current_rows, leftover.row_count AS leftover_rows,
       newest.amount AS current_amount, leftover.amount AS leftover_amount
FROM kinds AS newest
JOIN kinds AS leftover USING (ach_date, org_code, ind_code, field_name)
WHERE newest.is_current AND NOT leftover.is_current
