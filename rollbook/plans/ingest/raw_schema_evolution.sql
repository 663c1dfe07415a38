-- Per category and column: the values stored before and those that new workbooks add.
-- uses: raw_rows, raw_cells, raw_load_workbooks, promote_header_cells
WITH all_values AS (
    SELECT category, column_name, false AS is_new FROM raw_cells
    UNION ALL
    SELECT category, column_name, true
    FROM raw_load_workbooks JOIN promote_header_cells USING (file_id)
    WHERE status = 'imported'
), sizes AS (
    SELECT category, sum(n)::BIGINT AS row_count
    FROM (SELECT category, 1 AS n FROM raw_rows UNION ALL SELECT category, rows_imported FROM raw_load_workbooks)
    GROUP BY ALL
)
SELECT category, column_name, count(*) FILTER (NOT is_new) AS stored_values, count(*) FILTER (is_new) AS new_values,
       stored_values = 0 AS added, row_count
FROM all_values JOIN sizes USING (category)
GROUP BY category, column_name, row_count
