-- Each distinct text of the code, period and count columns, read as an integer by both rules.
-- uses: raw_cells, text_numbers, measure_columns
SELECT column_name, value AS raw_value, count(*) AS occurrences, truncated, rounded
FROM raw_cells LEFT JOIN text_numbers ON text = value
WHERE column_name IN ('codigo_de_la_institucion', 'ies_padre', 'ano', 'semestre')
   OR column_name IN (SELECT column_name FROM measure_columns)
GROUP BY ALL
