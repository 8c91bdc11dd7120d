-- The month ends of the two fiscal years. February is always listed as the 28th.
SELECT replace(strftime(last_day(first_day), '%Y%m%d'), '0229', '0228')::INTEGER AS ach_date
FROM range(DATE '2022-04-01', DATE '2024-04-01', INTERVAL 1 MONTH) AS months(first_day)
