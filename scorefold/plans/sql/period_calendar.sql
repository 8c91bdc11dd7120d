-- The fiscal attributes of the periods with clean rows.
SELECT ach_date, if(ach_date > 20230331, '23/24', '22/23') AS fy,
       (rank() OVER (ORDER BY ach_date) - count(*) OVER ())::INTEGER AS m_past,
       month(strptime(ach_date::VARCHAR, '%Y%m%d') - INTERVAL 3 MONTH)::INTEGER AS m_fy,
       12 - m_fy AS m_to_ye
FROM (SELECT DISTINCT ach_date FROM clean_submissions)
