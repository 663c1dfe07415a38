-- Type and nulls of every warehouse column, statistics of the integers and the most frequent texts.
WITH all_rows (table_name, fields) AS (
    SELECT 'wh_estudiantes', to_json(wh_estudiantes) FROM wh_estudiantes
    UNION ALL SELECT 'wh_institucion', to_json(wh_institucion) FROM wh_institucion
    UNION ALL SELECT 'wh_programa', to_json(wh_programa) FROM wh_programa
    UNION ALL SELECT 'wh_geografia', to_json(wh_geografia) FROM wh_geografia
    UNION ALL SELECT 'wh_tiempo', to_json(wh_tiempo) FROM wh_tiempo
    UNION ALL SELECT 'wh_sexo', to_json(wh_sexo) FROM wh_sexo
), cells AS (
    SELECT table_name, key AS column_name,
           CASE WHEN type = 'VARCHAR' THEN value ->> '$' END AS text,
           CASE WHEN type != 'VARCHAR' THEN value::BIGINT END AS number
    FROM all_rows, json_each(fields)
    WHERE type != 'NULL' AND key NOT IN ('id', 'created_at', 'updated_at')
), declared AS (
    SELECT table_name, column_name,
           MAP {'BIGINT': 'bigint', 'INTEGER': 'int', 'VARCHAR': 'string', 'TIMESTAMP': 'timestamp_ntz'}[data_type]
               AS data_type
    FROM information_schema.columns
    WHERE starts_with(table_name, 'wh_')
), nulls AS (
    SELECT table_name, key AS column_name, count(*) AS n_rows, count(*) FILTER (type = 'NULL') AS n_nulls
    FROM all_rows, json_each(fields)
    GROUP BY ALL
), numbers AS (
    SELECT table_name, column_name, min(number) AS min_value, max(number) AS max_value,
           avg(number) AS mean, coalesce(stddev_samp(number), 0) AS std, median(number)::DOUBLE AS median
    FROM cells
    WHERE number IS NOT NULL
    GROUP BY ALL
), texts AS (
    SELECT table_name, column_name, count(*) AS unique_count,
           min(length(text))::INTEGER AS min_length, max(length(text))::INTEGER AS max_length,
           list(text ORDER BY n DESC, text)[:5] AS top_values, list(n ORDER BY n DESC, text)[:5] AS top_counts
    FROM (SELECT table_name, column_name, text, count(*) AS n FROM cells WHERE text IS NOT NULL GROUP BY ALL)
    GROUP BY table_name, column_name
)
SELECT table_name, column_name, data_type, coalesce(n_rows - n_nulls, 0) AS non_null_count,
       coalesce(n_nulls, 0) AS null_count, coalesce(100 * n_nulls / n_rows, 0) AS null_pct,
       numbers.* EXCLUDE (table_name, column_name), texts.* EXCLUDE (table_name, column_name)
FROM declared
LEFT JOIN nulls USING (table_name, column_name)
LEFT JOIN numbers USING (table_name, column_name)
LEFT JOIN texts USING (table_name, column_name)
