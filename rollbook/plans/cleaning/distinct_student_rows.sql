-- Of each set of copies among the student rows alone, the row with the lowest id.
-- uses: conformed_rows
SELECT *, count(*) OVER copies_of AS copies
FROM conformed_rows
WHERE source = 0
WINDOW copies_of AS (PARTITION BY category, ano, signature)
QUALIFY id = min(id) OVER copies_of
