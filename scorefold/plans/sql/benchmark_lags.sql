-- The national rates of the latest four periods side by side.
SELECT ind_cd,
       max(national_rate) FILTER (m_past = 0) AS nm0, max(national_rate) FILTER (m_past = -1) AS nm1,
       max(national_rate) FILTER (m_past = -2) AS nm2, max(national_rate) FILTER (m_past = -3) AS nm3
FROM benchmark_rate
JOIN period_calendar USING (ach_date)
WHERE m_past > -4 AND submitting > 0
GROUP BY ALL
