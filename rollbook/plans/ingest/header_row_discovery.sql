-- Each workbook's data sheet, its header row and the number of data rows.
WITH candidates AS (
    SELECT file_id, sheet_idx, min(row_idx) AS header_row, true AS detected
    FROM sheet_rows
    WHERE row_idx < 15 AND list_count(cells) >= 5
      AND len([cell FOR cell IN cells IF regexp_matches(lower(cell), 'c[oó]digo|ies|instituci[oó]n')]) > 0
    GROUP BY ALL
    UNION ALL
    SELECT DISTINCT file_id, sheet_idx, 0, false FROM sheet_rows
), chosen AS (
    SELECT file_id, sheet_idx, header_row, detected, count(*) AS data_rows
    FROM candidates JOIN sheet_rows USING (file_id, sheet_idx)
    WHERE row_idx > header_row AND list_count(cells) > 0
    GROUP BY file_id, sheet_idx, header_row, detected
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY detected DESC, sheet_idx) = 1
)
SELECT file_id, sheet_idx, header_row, coalesce(detected, false) AS detected, coalesce(data_rows, 0) AS data_rows
FROM (SELECT DISTINCT file_id FROM sheet_rows) LEFT JOIN chosen USING (file_id)
