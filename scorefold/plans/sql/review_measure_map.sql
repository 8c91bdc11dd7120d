-- Each distinct map row with its use in the feed.
SELECT pcg_cd, ind_code, measure_type, fix_type, measure_label, coalesce(fix_type, measure_type) AS effective_type,
       count(ach_date) AS feed_rows, count(DISTINCT org_code) AS practices,
       min(ach_date) AS first_period, max(ach_date) AS last_period
FROM (SELECT DISTINCT *, measure_label AS field_name FROM measure_map)
LEFT JOIN load_feed USING (ind_code, field_name)
GROUP BY ALL
