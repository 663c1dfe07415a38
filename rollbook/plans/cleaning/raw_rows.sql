-- Every row of the three raw tables, with its category and its non-null data cells as a list.
WITH stacked AS (
    SELECT 0 AS source, 'raw_estudiantes' AS table_name, * FROM raw_estudiantes
    UNION ALL BY NAME SELECT 1 AS source, 'raw_docentes' AS table_name, * FROM raw_docentes
    UNION ALL BY NAME SELECT 2 AS source, 'raw_administrativos' AS table_name, * FROM raw_administrativos
), filled AS (
    SELECT source, id, list({'column_name': column_name, 'value': value} ORDER BY column_name) AS cells
    FROM (
        UNPIVOT stacked ON COLUMNS(* EXCLUDE (source, table_name, id, tabla, loaded_at))
        INTO NAME column_name VALUE value
    )
    GROUP BY ALL
)
SELECT source, table_name, id, tabla, regexp_replace(tabla, '[_-][0-9]{4}$', '') AS category,
       coalesce(cells, []) AS cells
FROM stacked LEFT JOIN filled USING (source, id)
