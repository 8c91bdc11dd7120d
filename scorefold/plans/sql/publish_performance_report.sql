-- The size, empty cells and denominator total of each performance export.
WITH records(export_name, cells, den) AS (
    SELECT 'fact_performance', [UNPACK(COLUMNS(*)::VARCHAR)], den FROM fact_performance
    UNION ALL SELECT 'fact_gpdata', [UNPACK(COLUMNS(*)::VARCHAR)], den FROM fact_unit_data
    UNION ALL SELECT 'dim_dates', [UNPACK(COLUMNS(*)::VARCHAR)], NULL FROM dim_dates
    UNION ALL SELECT 'dim_organisation', [UNPACK(COLUMNS(*)::VARCHAR)], NULL FROM dim_organisation
    UNION ALL SELECT 'dim_gpmapping', [UNPACK(COLUMNS(*)::VARCHAR)], NULL FROM dim_unit_mapping
    UNION ALL SELECT 'dim_scheme_info', [UNPACK(COLUMNS(*)::VARCHAR)], NULL FROM dim_scheme_info
), exports(export_name, column_count) AS (
    VALUES ('fact_performance', 25), ('fact_gpdata', 7), ('dim_dates', 7),
           ('dim_organisation', 9), ('dim_gpmapping', 11), ('dim_scheme_info', 10)
)
SELECT export_name, column_count, count(cells) AS row_count,
       coalesce(sum(len([cell FOR cell IN cells IF coalesce(cell, '') = ''])), 0)::BIGINT AS empty_cells,
       sum(den) AS den_total
FROM exports
LEFT JOIN records USING (export_name)
GROUP BY export_name, column_count
