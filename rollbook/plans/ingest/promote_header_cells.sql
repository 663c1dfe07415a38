-- The non-null cells below each workbook's header, under their column names.
-- uses: header_row_discovery, workbook_columns
SELECT file_id, row_idx, column_name, cells[place] AS value
FROM header_row_discovery JOIN sheet_rows USING (file_id, sheet_idx) JOIN workbook_columns USING (file_id)
WHERE row_idx > header_row AND cells[place] IS NOT NULL
