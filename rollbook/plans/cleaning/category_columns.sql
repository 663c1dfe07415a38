-- Each category's columns, with the category's rows and the column's non-null values.
-- uses: raw_rows, raw_cells
SELECT category, column_name, row_count, count(*) AS non_null_count, row_count - count(*) AS null_count
FROM raw_cells JOIN (SELECT category, count(*) AS row_count FROM raw_rows GROUP BY ALL) USING (category)
GROUP BY category, column_name, row_count
