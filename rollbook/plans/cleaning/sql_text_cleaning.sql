-- The raw spellings that cleaning merges into one value, per raw table and column.
-- uses: cleaned_cells
SELECT table_name, column_name, cleaned, sum(n)::BIGINT AS occurrences, count(*) AS spellings,
       first(value ORDER BY n DESC, value) AS usual_spelling
FROM (SELECT table_name, column_name, cleaned, value, count(*) AS n FROM cleaned_cells GROUP BY ALL)
GROUP BY table_name, column_name, cleaned
