-- Type, nulls and statistics of every kept column of every cleaned workbook.
-- uses: promote_header_cells, workbook_clean_files
WITH cells AS (
    SELECT file_id, column_name, nullif(regexp_replace(value, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS text,
           CASE WHEN regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END AS number
    FROM promote_header_cells
), kinds AS (
    SELECT file_id, column_name, count(text) AS filled,
           if(filled > 0 AND filled = count(number), 'number', 'text') AS data_type
    FROM cells
    GROUP BY file_id, column_name
), numbers AS (
    SELECT file_id, column_name, 'number' AS data_type, min(number) AS min_value, max(number) AS max_value,
           avg(number) AS mean, coalesce(stddev_samp(number), 0) AS std, median(number) AS median
    FROM cells
    GROUP BY file_id, column_name
), texts AS (
    SELECT file_id, column_name, 'text' AS data_type, count(text) AS unique_count,
           min(length(text))::INTEGER AS min_length, max(length(text))::INTEGER AS max_length,
           (list(text ORDER BY n DESC, text) FILTER (text IS NOT NULL))[:5] AS top_values,
           (list(n ORDER BY n DESC, text) FILTER (text IS NOT NULL))[:5] AS top_counts
    FROM (SELECT file_id, column_name, text, count(*) AS n FROM cells GROUP BY ALL)
    GROUP BY file_id, column_name
)
SELECT file_id, category, column_name, data_type, filled AS non_null_count, rows_output - filled AS null_count,
       if(rows_output = 0, 0, 100 * (rows_output - filled) / rows_output) AS null_pct,
       min_value, max_value, mean, std, median, unique_count, min_length, max_length, top_values, top_counts
FROM kinds
JOIN workbook_clean_files USING (file_id)
LEFT JOIN numbers USING (file_id, column_name, data_type)
LEFT JOIN texts USING (file_id, column_name, data_type)
