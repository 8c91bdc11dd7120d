-- The practices and indicators whose status differs between the latest two periods.
SELECT gp_cd, ind_cd, earlier.status AS status_before, now.status AS status_now,
       earlier.den AS den_before, now.den AS den_now
FROM practice_statuses AS earlier
JOIN practice_statuses AS now USING (gp_cd, ind_cd)
WHERE earlier.m_past = -1 AND now.m_past = 0 AND earlier.status <> now.status
