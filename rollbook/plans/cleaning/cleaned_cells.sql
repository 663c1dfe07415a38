-- The raw cells with their cleaned text and their label.
-- uses: raw_cells, normalize_text_values
SELECT raw_cells.*, cleaned, label FROM raw_cells JOIN normalize_text_values ON raw_value = value
