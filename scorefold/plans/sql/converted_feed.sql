-- Every raw row, with its value as a number, its day and moment of submission, and whether its keys are listed.
SELECT quality_service, org_name, org_code, ach_date, ind_code, field_name,
       CASE WHEN raw_value IN ('Y', 'N') THEN (raw_value = 'Y')::INTEGER::DOUBLE
            WHEN regexp_full_match(raw_value, ' *[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)? *')
                 AND isfinite(TRY_CAST(raw_value AS DOUBLE)) THEN TRY_CAST(raw_value AS DOUBLE)
       END AS amount,
       default_values_used, submit_user_id, submit_date, submit_time, last_submission,
       CASE WHEN regexp_full_match(submit_date, '\d{4}-\d\d-\d\d') AND submit_date >= '0001'
            THEN TRY_CAST(submit_date AS DATE) END AS submit_day,
       CASE WHEN regexp_full_match(submit_time, '\d\d:\d\d:\d\d') AND submit_time < '24'
            THEN submit_day + TRY_CAST(submit_time AS TIME) END AS submitted_at,
       (ind_code IN ('NCD003', 'NCD004', 'NCD005', 'NCD026', 'NCD112', 'NCD120', 'NCD123')) IS TRUE AS code_listed,
       (ach_date IN (SELECT ach_date FROM listed_periods)) IS TRUE AS period_listed
FROM submission_feed
