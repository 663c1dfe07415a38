-- Per category and column: whether it is too sparse to keep, and the values that cleaning turns null.
-- uses: category_columns, cleaned_cells
SELECT category, column_name, row_count, null_count, 10 * null_count > 9 * row_count AS dropped,
       CASE WHEN NOT dropped THEN count(*) - count(cleaned) END AS nullified
FROM category_columns JOIN cleaned_cells USING (category, column_name)
GROUP BY category, column_name, row_count, null_count
