-- The raw rows of listed codes and periods.
SELECT * EXCLUDE (submit_day, submitted_at, code_listed, period_listed)
FROM converted_feed
WHERE code_listed AND period_listed
