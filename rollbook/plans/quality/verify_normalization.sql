-- Signs of uncleaned text in every raw column, before and after cleaning.
-- uses: cleaned_cells
WITH all_columns AS (
    SELECT 'raw_estudiantes' AS table_name, column_name FROM (DESCRIBE raw_estudiantes)
    UNION ALL SELECT 'raw_docentes', column_name FROM (DESCRIBE raw_docentes)
    UNION ALL SELECT 'raw_administrativos', column_name FROM (DESCRIBE raw_administrativos)
), texts AS (
    SELECT table_name, column_name, unnest(['raw', 'cleaned']) AS stage, unnest([value, cleaned]) AS text
    FROM all_columns LEFT JOIN cleaned_cells USING (table_name, column_name)
    WHERE column_name NOT IN ('id', 'tabla', 'loaded_at')
)
SELECT table_name, column_name, stage,
       count(*) FILTER (regexp_matches(text, '(?i)[áéíóúàèìòùñ]')) AS accented,
       count(*) FILTER (contains(text, '  ')) AS double_spaced,
       count(*) FILTER (regexp_full_match(text, ' *')) AS blank,
       count(*) FILTER (lower(text) != text) AS upper_case,
       accented + double_spaced + blank + upper_case = 0 AS passed
FROM texts
GROUP BY table_name, column_name, stage
