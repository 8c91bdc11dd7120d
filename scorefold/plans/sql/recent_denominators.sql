-- Each practice's latest four denominators and their mean.
SELECT gp_cd, ncd_cd,
       sum(den) FILTER (m_past = 0) AS den0, sum(den) FILTER (m_past = -1) AS den1,
       sum(den) FILTER (m_past = -2) AS den2, sum(den) FILTER (m_past = -3) AS den3,
       avg(den) AS mean_den
FROM unit_measures
JOIN period_calendar USING (ach_date)
WHERE m_past > -4
GROUP BY ALL
