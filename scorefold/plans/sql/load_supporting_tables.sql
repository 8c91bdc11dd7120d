-- The size and the null cells of each stored table. Each list holds the number of values in every column.
WITH counted(table_name, row_count, filled) AS (
    SELECT 'care_networks', count(*),
           [count(pcn_cd), count(pcn_nm), count(subicb_cd), count(subicb_nm), count(open_date), count(close_date)]
    FROM care_networks
    UNION ALL
    SELECT 'practice_spells', count(*), [count(gp_cd), count(gp_nm), count(pcn_cd), count(start_rel), count(end_rel)]
    FROM practice_spells
    UNION ALL
    SELECT 'patient_lists', count(*), [count(extract_date), count(gp_cd), count(sex), count(age_band), count(pats)]
    FROM patient_lists
    UNION ALL
    SELECT 'area_lookup', count(*),
           [count(subicb_cd), count(subicb_nm), count(icb_cd), count(icb_nm), count(reg_cd), count(reg_nm)]
    FROM area_lookup
    UNION ALL
    SELECT 'measure_map', n, [*COLUMNS(* EXCLUDE n)] FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM measure_map)
    UNION ALL
    SELECT 'scheme_info', n, [*COLUMNS(* EXCLUDE n)] FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM scheme_info)
    UNION ALL
    SELECT 'projection_rules', n, [*COLUMNS(* EXCLUDE n)]
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM projection_rules)
    UNION ALL
    SELECT 'system_suppliers', n, [*COLUMNS(* EXCLUDE n)]
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM system_suppliers)
    UNION ALL
    SELECT 'local_returns', n, [*COLUMNS(* EXCLUDE n)] FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM local_returns)
    UNION ALL
    SELECT 'organisation', n, [*COLUMNS(* EXCLUDE n)]
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM build_organisation)
    UNION ALL
    SELECT 'unit_population', n, [*COLUMNS(* EXCLUDE n)]
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM build_unit_population)
)
SELECT table_name, len(filled)::INTEGER AS column_count, row_count,
       (row_count * len(filled) - list_sum(filled))::BIGINT AS null_cells
FROM counted
