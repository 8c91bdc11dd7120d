-- Each network's latest rate, with what the lookups and supporting tables say about its indicator.
SELECT latest.pcn_cd, latest.ind_cd, p_ind_ach,
       (SELECT nm0 FROM benchmark_lags WHERE ind_cd = latest.ind_cd) AS national_rate,
       (SELECT rule_cd FROM projection_rules WHERE ind_cd = latest.ind_cd AND m_fy = calendar.m_fy) AS rule_cd,
       (SELECT count(*) FROM measure_map
        WHERE ind_code IN (SELECT ncd_cd FROM scheme_info AS info WHERE info.pcg_cd = latest.ind_cd)) AS mapped_labels,
       (SELECT count(*) FROM local_returns
        WHERE ind_cd = latest.ind_cd
          AND gp_cd IN (SELECT gp_cd FROM build_organisation WHERE pcn_cd = latest.pcn_cd)) AS return_count
FROM group_achievement AS latest
JOIN period_calendar AS calendar USING (ach_date)
WHERE ach_date = (SELECT max(ach_date) FROM group_achievement)
