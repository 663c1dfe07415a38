-- Per category: the rows before and after cleaning, the columns kept and the cells changed.
-- uses: raw_rows, cleaned_cells
SELECT category, count(DISTINCT (source, id)) AS rows_input,
       count(DISTINCT (source, id)) FILTER (cleaned IS NOT NULL) AS rows_output,
       count(DISTINCT column_name)::INTEGER AS column_count,
       count(*) FILTER (cleaned IS DISTINCT FROM value) AS cells_changed
FROM raw_rows LEFT JOIN cleaned_cells USING (source, id, category)
GROUP BY category
