-- The population of every open network, and the mean of the known ones.
SELECT pcn_cd, sum(list_size)::BIGINT AS pcn_list, avg(sum(list_size)) OVER () AS nat_avg_list
FROM build_unit_population
GROUP BY pcn_cd
