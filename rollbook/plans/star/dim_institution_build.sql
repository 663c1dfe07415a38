-- The most complete record of each institution code.
-- uses: institution_records
SELECT row_number() OVER (ORDER BY codigo_ies) AS id, * EXCLUDE (source, source_id, completeness)
FROM (SELECT DISTINCT ON (codigo_ies) * FROM institution_records ORDER BY completeness DESC, source, source_id)
