-- The blanks of each category's columns, and their five smallest other values.
-- uses: raw_cells, category_columns
SELECT category, column_name, row_count, row_count - count(*) FILTER (value != '') AS blank_count,
       100 * blank_count / row_count AS blank_pct,
       least(count(DISTINCT value) FILTER (value != ''), 5)::INTEGER AS sample_count,
       coalesce(list(DISTINCT value ORDER BY value) FILTER (value != ''), [])[:5] AS sample_values
FROM raw_cells JOIN category_columns USING (category, column_name)
GROUP BY category, column_name, row_count
