-- Rows belong to one session if the same number of long pauses precedes them.
WITH moments AS (
    SELECT org_code, submit_user_id, submitted_at, count(*) AS sent,
           submitted_at - lag(submitted_at) OVER (PARTITION BY org_code, submit_user_id ORDER BY submitted_at) AS pause
    FROM converted_feed
    WHERE submit_user_id IS NOT NULL AND submitted_at IS NOT NULL
    GROUP BY org_code, submit_user_id, submitted_at
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY org_code, submit_user_id ORDER BY submitted_at) AS pauses
    FROM moments
)
SELECT org_code, submit_user_id, min(submitted_at) AS first_at, max(submitted_at) AS last_at,
       sum(sent)::BIGINT AS row_count
FROM numbered
GROUP BY org_code, submit_user_id, pauses
