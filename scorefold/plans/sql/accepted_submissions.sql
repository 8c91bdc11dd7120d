-- The newest versions, and everything from the automatic extraction.
SELECT * FROM load_feed WHERE last_submission = 'Y' OR submit_user_id = 'cro-processor'
