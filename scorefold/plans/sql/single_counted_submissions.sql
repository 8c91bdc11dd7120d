-- The accepted rows, without the automatic ones that have a newest version beside them.
SELECT * FROM load_feed
WHERE last_submission = 'Y' OR submit_user_id = 'cro-processor'
QUALIFY rank() OVER (PARTITION BY ach_date, org_code, ind_code, field_name
                     ORDER BY last_submission IS DISTINCT FROM 'Y') = 1
