-- The raw rows of October 2023, whatever their code.
SELECT * EXCLUDE (submit_day, submitted_at, code_listed, period_listed)
FROM converted_feed
WHERE ach_date = 20231031
