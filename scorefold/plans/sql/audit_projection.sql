-- The projection from the latest period.
SELECT * FROM origin_projection WHERE ach_date = (SELECT max(ach_date) FROM period_calendar)
