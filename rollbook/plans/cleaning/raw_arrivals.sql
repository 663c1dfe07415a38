-- When each raw row was loaded, and which of three runs receives it: before 2024, in 2024, or later.
SELECT *, least(greatest(year(loaded_at) - 2022, 1), 3)::INTEGER AS run
FROM (
    SELECT 0 AS source, id, loaded_at FROM raw_estudiantes
    UNION ALL SELECT 1, id, loaded_at FROM raw_docentes
    UNION ALL SELECT 2, id, loaded_at FROM raw_administrativos
)
