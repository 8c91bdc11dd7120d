-- The clean values that had been submitted within some days of the period's end, as far as those days have passed.
WITH arrivals AS (
    SELECT *, unnest([3, 7, 14, 30, 60]) AS within_days, strptime(ach_date::VARCHAR, '%Y%m%d')::DATE AS period_end,
           if(TRY_CAST(submit_date AS DATE)::VARCHAR = submit_date, TRY_CAST(submit_date AS DATE), NULL) AS sent_on
    FROM mapped_submissions
    WHERE measure_type IN ('NUM', 'DEN', 'PCA')
), totals AS (
    SELECT ach_date, ind_code, within_days, (SELECT max(sent_on) FROM arrivals) - period_end AS age,
           sum(amount) FILTER (measure_type = 'NUM' AND sent_on - period_end <= within_days) AS early_num,
           sum(amount) FILTER (measure_type = 'DEN' AND sent_on - period_end <= within_days) AS early_den,
           sum(amount) FILTER (measure_type = 'NUM') AS num, sum(amount) FILTER (measure_type = 'DEN') AS den
    FROM arrivals
    GROUP BY ach_date, ind_code, within_days, period_end
)
SELECT ach_date, ind_code AS ncd_cd, within_days,
       if(within_days <= age, early_den, NULL) AS den_known,
       if(within_days <= age, coalesce(early_den, 0) / nullif(den, 0), NULL) AS den_share,
       if(within_days <= age, early_num / nullif(early_den, 0), NULL) AS early_rate,
       num / nullif(den, 0) AS final_rate, (age >= 60) IS NOT TRUE AS provisional
FROM totals
