-- Each category's workbook columns in order of first appearance.
-- uses: workbook_columns
WITH first_uses AS (
    SELECT category, column_name, file_name, file_id, place, count(*) OVER same_column AS file_count
    FROM source_files JOIN workbook_columns USING (file_id)
    WHERE ends_with(file_name, '.xlsx')
    WINDOW same_column AS (PARTITION BY category, column_name)
    QUALIFY row_number() OVER (same_column ORDER BY file_name, file_id) = 1
)
SELECT category, column_name,
       (row_number() OVER (PARTITION BY category ORDER BY file_name, file_id, place))::INTEGER AS ordinal,
       file_id AS first_file_id, file_count
FROM first_uses
