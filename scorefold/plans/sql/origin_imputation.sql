-- Original, national and patched rates as they would be if each period in turn were the latest.
WITH looking_back AS (
    SELECT ach_date AS origin, m_fy, m_to_ye, back, m_past - back AS m_past
    FROM (SELECT *, unnest(range(4)) AS back FROM period_calendar)
), lags AS (
    SELECT pcn_cd, ind_cd, origin AS ach_date, m_fy, m_to_ye,
           list(p_ind_ach ORDER BY back) AS own, list(national_rate ORDER BY back) AS pooled
    FROM looking_back
    JOIN (SELECT ach_date, m_past FROM period_calendar) USING (m_past)
    JOIN group_rates USING (ach_date)
    JOIN benchmark_rate USING (ach_date, ind_cd)
    GROUP BY pcn_cd, ind_cd, origin, m_fy, m_to_ye
)
SELECT pcn_cd, ind_cd, ach_date, m_fy, own[1] AS p_ind_ach,
       own[1] AS m0, own[2] AS m1, own[3] AS m2, own[4] AS m3, m_to_ye,
       pooled[1] AS nm0, pooled[2] AS nm1, pooled[3] AS nm2, pooled[4] AS nm3,
       coalesce(m0, list_avg(own), nm0) AS m0_patched, coalesce(m1, list_avg(own), nm1) AS m1_patched,
       coalesce(m2, list_avg(own), nm2) AS m2_patched, coalesce(m3, list_avg(own), nm3) AS m3_patched
FROM lags
