-- How each workbook's columns compare with those of its category's other workbooks.
-- uses: header_row_discovery, workbook_columns, category_schema_union
WITH files AS (
    SELECT file_id, category, count(*) OVER (PARTITION BY category) AS all_files
    FROM source_files JOIN header_row_discovery USING (file_id)
    WHERE ends_with(file_name, '.xlsx') AND data_rows > 0
)
SELECT file_id, category, count(place)::INTEGER AS column_count,
       (count(*) FILTER (file_count = all_files))::INTEGER AS common_count,
       (count(*) FILTER (file_count < all_files))::INTEGER AS variable_count,
       variable_count = 0 AS category_passed,
       coalesce(
           list(column_name ORDER BY column_name) FILTER (place IS NOT NULL AND 2 * file_count < all_files), []
       ) AS extra_columns,
       coalesce(
           list(column_name ORDER BY column_name) FILTER (place IS NULL AND 2 * file_count > all_files), []
       ) AS missing_columns
FROM files LEFT JOIN category_schema_union USING (category) LEFT JOIN workbook_columns USING (file_id, column_name)
GROUP BY file_id, category
