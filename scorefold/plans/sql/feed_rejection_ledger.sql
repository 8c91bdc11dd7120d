-- Raw rows by the first outcome that applies to them.
WITH label_types AS (
    SELECT ind_code, measure_label AS field_name, list(measure_type) AS types FROM measure_map GROUP BY ALL
)
SELECT ach_date, ind_code,
       CASE WHEN NOT code_listed THEN 'code_not_listed'
            WHEN NOT period_listed THEN 'period_not_listed'
            WHEN (last_submission = 'Y' OR submit_user_id = 'cro-processor') IS NOT TRUE THEN 'not_accepted'
            WHEN types IS NULL THEN 'label_unmapped'
            WHEN NOT list_has_any(types, ['NUM', 'DEN', 'PCA']) THEN 'type_not_scored'
            WHEN field_name = 'Inscope bookings' THEN 'label_excluded'
            WHEN ind_code IN ('NCD005', 'NCD112') AND ach_date > 20230331 THEN 'code_retired'
            WHEN amount IS NULL THEN 'kept_without_value'
            ELSE 'kept'
       END AS outcome,
       count(*) AS row_count, count(DISTINCT org_code) AS practices
FROM converted_feed
LEFT JOIN label_types USING (ind_code, field_name)
GROUP BY ALL
