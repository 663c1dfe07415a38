-- The decision on each delivered file.
WITH files AS (
    SELECT *, ends_with(file_name, '.xlsx') AND coalesce(size_bytes, 0) > 15 * 1024 * 1024 AS oversize FROM source_files
)
SELECT file_id, category, file_name,
       CASE
           WHEN count(manifest_at) OVER same_name > 0 THEN 'known'
           WHEN oversize THEN 'too_large'
           WHEN min(file_id) FILTER (NOT oversize) OVER same_name < file_id THEN 'repeat'
           ELSE 'admitted'
       END AS decision
FROM files
WINDOW same_name AS (PARTITION BY category, file_name)
