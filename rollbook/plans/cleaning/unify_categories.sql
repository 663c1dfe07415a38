-- Per category: its empty, duplicate and remaining rows, and their years.
-- uses: raw_rows, unified_rows
SELECT category, count(*) AS rows_in,
       (count(*) - coalesce(sum(copies), 0))::BIGINT AS empty_rows,
       coalesce(sum(copies - 1), 0)::BIGINT AS duplicates,
       count(copies) AS rows_out,
       coalesce(list(DISTINCT ano ORDER BY ano) FILTER (ano IS NOT NULL), []) AS years
FROM raw_rows LEFT JOIN unified_rows USING (source, id, category)
WHERE NOT ends_with(tabla, '_unified')
GROUP BY category
