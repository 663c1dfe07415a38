-- One row per non-null data cell of the raw tables.
-- uses: raw_rows
SELECT * EXCLUDE (cells), unnest(cells, recursive := true) FROM raw_rows
