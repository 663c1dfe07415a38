-- One row per delivered category, name and hash that the import log lacks.
SELECT category, file_name, file_hash, count(*) AS deliveries, min(file_id) AS first_file_id,
       max(size_bytes) AS max_size_bytes
FROM source_files ANTI JOIN import_log USING (category, file_name, file_hash)
GROUP BY ALL
