-- The office-staff rows whose total and three keys are all good.
-- uses: resolved_rows
SELECT *
FROM (
    SELECT source_id, institucion_id, geografia_ies_id, tiempo_id,
           coalesce(ints['auxiliar'], 0) AS auxiliar, coalesce(ints['tecnico'], 0) AS tecnico,
           coalesce(ints['profesional'], 0) AS profesional, coalesce(ints['directivo'], 0) AS directivo,
           measure AS total
    FROM resolved_rows
    WHERE source = 2
)
WHERE COLUMNS(*) IS NOT NULL
