-- Raw rows per day and channel.
SELECT submit_day, if(submit_user_id = 'cro-processor', 'system', 'manual') AS channel, count(*) AS row_count,
       count(*) FILTER (last_submission = 'N') AS superseded_rows, count(*) FILTER (amount IS NULL) AS unreadable_rows
FROM converted_feed
GROUP BY ALL
