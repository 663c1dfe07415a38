-- The five quality checks over the rows and headers of each category's newly imported workbooks.
-- uses: raw_load_workbooks, promote_header_cells, workbook_columns
WITH files AS (
    SELECT * FROM raw_load_workbooks WHERE status = 'imported'
), sizes AS (
    SELECT category, count(*) AS file_count, sum(rows_imported)::BIGINT AS n_rows FROM files GROUP BY ALL
), cells AS (
    SELECT * FROM promote_header_cells JOIN files USING (file_id)
), contents AS (
    SELECT category, count(*) AS filled_rows, count(DISTINCT content) AS distinct_rows
    FROM (
        SELECT category, list((column_name, value) ORDER BY column_name) AS content
        FROM cells
        GROUP BY category, file_id, row_idx
    )
    GROUP BY ALL
), columns AS (
    SELECT category, count(*) AS used, list(column_name ORDER BY column_name) FILTER (2 * n_values < n_rows) AS rare
    FROM (SELECT category, column_name, count(*) AS n_values FROM cells GROUP BY ALL) JOIN sizes USING (category)
    GROUP BY ALL
), headers AS (
    SELECT category, list(column_name ORDER BY column_name) AS partial
    FROM (SELECT category, column_name, count(*) AS n FROM workbook_columns JOIN files USING (file_id) GROUP BY ALL)
    JOIN sizes USING (category)
    WHERE n < file_count
    GROUP BY ALL
), shapes AS (
    SELECT category, file_count, n_rows, coalesce(used, 0) AS n_columns,
           n_rows - coalesce(distinct_rows + (filled_rows < n_rows)::INTEGER, 1) AS n_duplicates,
           coalesce(rare, []) AS sparse, coalesce(partial, []) AS unshared
    FROM sizes LEFT JOIN contents USING (category) LEFT JOIN columns USING (category) LEFT JOIN headers USING (category)
)
SELECT category, 'null_threshold' AS check_name, file_count, len(sparse) AS observed, len(sparse) = 0 AS passed,
       sparse AS failing_columns
FROM shapes
UNION ALL SELECT category, 'schema_consistency', file_count, len(unshared), len(unshared) = 0, unshared FROM shapes
UNION ALL SELECT category, 'not_empty', file_count, n_rows, n_rows > 0, [] FROM shapes
UNION ALL SELECT category, 'no_duplicate_rows', file_count, n_duplicates, n_duplicates = 0, [] FROM shapes
UNION ALL SELECT category, 'min_columns', file_count, n_columns, n_columns >= 2, [] FROM shapes
