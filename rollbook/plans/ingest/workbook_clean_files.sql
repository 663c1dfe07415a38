-- Each workbook's size after cleaning, and its quality verdict.
-- uses: header_row_discovery, promote_header_cells
WITH stripped AS (
    SELECT file_id, row_idx, column_name,
           nullif(regexp_replace(value, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS text
    FROM promote_header_cells
), row_counts AS (
    SELECT file_id, count(*) AS n_rows, count(*) - count(DISTINCT content) AS n_duplicates
    FROM (
        SELECT file_id, list((column_name, text) ORDER BY column_name) AS content
        FROM stripped
        WHERE text IS NOT NULL
        GROUP BY file_id, row_idx
    )
    GROUP BY file_id
), column_counts AS (
    SELECT file_id, count(text) AS filled FROM stripped GROUP BY file_id, column_name
)
SELECT file_id, category, data_rows AS rows_input, coalesce(n_rows, 0) AS rows_output,
       count(filled)::INTEGER AS column_count, coalesce(n_duplicates, 0) AS duplicate_rows,
       (count(*) FILTER (2 * filled < n_rows))::INTEGER AS sparse_columns,
       rows_output > 0 AND duplicate_rows = 0 AND sparse_columns = 0 AND column_count >= 2 AS passed
FROM header_row_discovery
LEFT JOIN source_files USING (file_id)
LEFT JOIN row_counts USING (file_id)
LEFT JOIN column_counts USING (file_id)
WHERE data_rows > 0
GROUP BY file_id, category, data_rows, n_rows, n_duplicates
