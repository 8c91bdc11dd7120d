-- The networks in each of the twelve bands.
SELECT ach_date, ind_cd, band::INTEGER AS p_ind_pts_bin,
       count(*) FILTER (band = own_band) AS networks, avg((band = own_band)::INTEGER) AS network_share
FROM (SELECT ach_date, ind_cd, p_ind_pts_bin AS own_band, unnest(range(-1, 11)) AS band FROM fact_performance)
GROUP BY ach_date, ind_cd, band
