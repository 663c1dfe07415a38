-- The teacher rows whose measure and six keys are all good.
-- uses: resolved_rows
SELECT *
FROM (
    SELECT source_id, institucion_id, geografia_ies_id, sexo_id, nivel_formacion_docente_id, dedicacion_docente_id,
           tiempo_id, measure AS cantidad_docentes
    FROM resolved_rows
    WHERE source = 1
)
WHERE COLUMNS(*) IS NOT NULL
