-- The size, empty cells and flagged records of each quality export.
WITH records(export_name, cells, flagged) AS (
    SELECT 'fact_data_quality', [UNPACK(COLUMNS(*)::VARCHAR)], num_zero OR num_null OR den_zero OR den_null
    FROM fact_data_quality
    UNION ALL SELECT 'dim_system_suppliers', [UNPACK(COLUMNS(*)::VARCHAR)], NULL FROM dim_system_suppliers
), exports(export_name, column_count) AS (
    VALUES ('fact_data_quality', 14), ('dim_system_suppliers', 5)
)
SELECT export_name, column_count, count(cells) AS row_count,
       coalesce(sum(len([cell FOR cell IN cells IF coalesce(cell, '') = ''])), 0)::BIGINT AS empty_cells,
       if(export_name = 'fact_data_quality', count(*) FILTER (flagged), NULL) AS flagged_rows
FROM exports
LEFT JOIN records USING (export_name)
GROUP BY export_name, column_count
