-- The delay of each practice's first submission, summarised.
WITH delays AS (
    SELECT ach_date, ind_code, (min(submit_day) - strptime(ach_date::VARCHAR, '%Y%m%d')::DATE)::INTEGER AS delay
    FROM converted_feed
    WHERE code_listed AND period_listed AND submit_day IS NOT NULL
    GROUP BY ach_date, org_code, ind_code
), ranked AS (
    SELECT *, 100 * count(*) OVER (PARTITION BY ach_date, ind_code ORDER BY delay)
                  // count(*) OVER (PARTITION BY ach_date, ind_code) AS covered
    FROM delays
)
SELECT ach_date, ind_code, count(*) AS practices, avg(delay) AS mean_days,
       min(delay) FILTER (covered >= 50) AS median_days, min(delay) FILTER (covered >= 90) AS p90_days,
       max(delay) AS max_days
FROM ranked
GROUP BY ALL
