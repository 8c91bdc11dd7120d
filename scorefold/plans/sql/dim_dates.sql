-- The periods in which a network has a denominator.
SELECT ach_date, fy, ach_date // 100 AS ym, strftime(month_end, '%Y_%m') AS y_m,
       (rank() OVER (ORDER BY ach_date) - count(*) OVER ())::INTEGER AS m_past,
       m_fy, upper(strftime(month_end, '%b')) AS m_nm
FROM (SELECT *, strptime(ach_date::VARCHAR, '%Y%m%d') AS month_end FROM period_calendar)
WHERE ach_date IN (SELECT ach_date FROM group_panel WHERE submit_status)
ORDER BY ach_date DESC
