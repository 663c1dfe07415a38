-- Every input table with its numbers of rows and columns.
WITH all_columns (layer, table_name, row_count, column_name) AS (
    SELECT 'files', 'source_files', (SELECT count(*) FROM source_files), column_name
    FROM (DESCRIBE source_files)
    UNION ALL SELECT 'files', 'sheet_rows', (SELECT count(*) FROM sheet_rows), column_name
    FROM (DESCRIBE sheet_rows)
    UNION ALL SELECT 'files', 'import_log', (SELECT count(*) FROM import_log), column_name
    FROM (DESCRIBE import_log)
    UNION ALL SELECT 'raw', 'raw_estudiantes', (SELECT count(*) FROM raw_estudiantes), column_name
    FROM (DESCRIBE raw_estudiantes)
    UNION ALL SELECT 'raw', 'raw_docentes', (SELECT count(*) FROM raw_docentes), column_name
    FROM (DESCRIBE raw_docentes)
    UNION ALL SELECT 'raw', 'raw_administrativos', (SELECT count(*) FROM raw_administrativos), column_name
    FROM (DESCRIBE raw_administrativos)
    UNION ALL SELECT 'warehouse', 'wh_estudiantes', (SELECT count(*) FROM wh_estudiantes), column_name
    FROM (DESCRIBE wh_estudiantes)
    UNION ALL SELECT 'warehouse', 'wh_institucion', (SELECT count(*) FROM wh_institucion), column_name
    FROM (DESCRIBE wh_institucion)
    UNION ALL SELECT 'warehouse', 'wh_programa', (SELECT count(*) FROM wh_programa), column_name
    FROM (DESCRIBE wh_programa)
    UNION ALL SELECT 'warehouse', 'wh_geografia', (SELECT count(*) FROM wh_geografia), column_name
    FROM (DESCRIBE wh_geografia)
    UNION ALL SELECT 'warehouse', 'wh_tiempo', (SELECT count(*) FROM wh_tiempo), column_name
    FROM (DESCRIBE wh_tiempo)
    UNION ALL SELECT 'warehouse', 'wh_sexo', (SELECT count(*) FROM wh_sexo), column_name
    FROM (DESCRIBE wh_sexo)
)
SELECT layer, table_name, row_count, count(*)::INTEGER AS column_count,
       list(column_name ORDER BY column_name) AS column_names
FROM all_columns
GROUP BY ALL
