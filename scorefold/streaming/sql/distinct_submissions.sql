-- Each feed row once.
SELECT DISTINCT * FROM load_feed
