-- Each workbook's kept columns, with their position from 1.
-- uses: header_row_discovery
WITH header_cells AS (
    SELECT file_id, generate_subscripts(cells, 1) AS place, unnest(cells) AS cell
    FROM header_row_discovery JOIN sheet_rows USING (file_id, sheet_idx)
    WHERE row_idx = header_row
), named AS (
    SELECT file_id, place,
           lower(regexp_replace(cell, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS lowered,
           translate(lowered, 'áàäâéèëêíìïîóòöôúùüûñ', 'aaaaeeeeiiiioooouuuun') AS folded,
           regexp_replace(regexp_replace(folded, '[\s\v\x85\pZ.-]+', '_', 'g'), '[^a-z0-9_]', '', 'g') AS name
    FROM header_cells
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY file_id, name ORDER BY place) - 1 AS earlier_uses
    FROM named
    WHERE name != '' AND NOT starts_with(name, 'unnamed')
)
SELECT file_id, if(earlier_uses = 0, name, name || '_' || earlier_uses) AS column_name, min(place) AS place
FROM numbered
GROUP BY ALL
