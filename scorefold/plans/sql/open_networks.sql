-- The networks that had not closed before the latest loaded period.
SELECT pcn_cd, pcn_nm, subicb_cd, subicb_nm, open_date, close_date
FROM care_networks
WHERE close_date IS NULL OR close_date >= (SELECT max(ach_date) FROM load_feed)
