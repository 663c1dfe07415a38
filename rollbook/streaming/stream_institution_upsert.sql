-- The most complete record of each institution among the student rows.
-- uses: institution_records
SELECT DISTINCT ON (codigo_ies) * EXCLUDE (source, source_id), source_id
FROM institution_records
WHERE source = 0
ORDER BY completeness DESC, source_id
