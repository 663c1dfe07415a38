-- Of each set of copies, the row with the lowest id.
-- uses: conformed_rows
SELECT *, count(*) OVER copies_of AS copies
FROM conformed_rows
WINDOW copies_of AS (PARTITION BY category, ano, signature)
QUALIFY row_number() OVER (copies_of ORDER BY id, source) = 1
