-- The open year beside the same months of the year before.
SELECT now.ach_date, now.pcn_cd, now.ind_cd, now.den, now.p_ind_ach,
       earlier.den AS prior_den, earlier.p_ind_ach AS prior_ach,
       now.p_ind_ach - earlier.p_ind_ach AS ach_change, now.den / nullif(earlier.den, 0) AS den_ratio
FROM group_rates AS now
LEFT JOIN group_rates AS earlier
       ON earlier.pcn_cd = now.pcn_cd AND earlier.ind_cd = now.ind_cd
      AND earlier.ach_date // 100 = now.ach_date // 100 - 100
WHERE now.ach_date > 20230331
