-- What becomes of each workbook in a load.
-- uses: header_row_discovery
WITH judged AS (
    SELECT file_id, category, data_rows,
           CASE
               WHEN logged THEN 'logged'
               WHEN coalesce(data_rows, 0) = 0 THEN 'no_data'
               WHEN min(file_id) FILTER (data_rows > 0) OVER same_content < file_id THEN 'repeat'
               ELSE 'imported'
           END AS status
    FROM source_files
    LEFT JOIN header_row_discovery USING (file_id)
    LEFT JOIN (SELECT DISTINCT category, file_name, file_hash, true AS logged FROM import_log)
        USING (category, file_name, file_hash)
    WHERE ends_with(file_name, '.xlsx')
    WINDOW same_content AS (PARTITION BY category, file_name, file_hash)
)
SELECT file_id, category, status, if(status = 'imported', data_rows, 0) AS rows_imported FROM judged
