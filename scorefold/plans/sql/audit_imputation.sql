-- The imputation at the latest period.
SELECT * FROM origin_imputation WHERE ach_date = (SELECT max(ach_date) FROM period_calendar)
