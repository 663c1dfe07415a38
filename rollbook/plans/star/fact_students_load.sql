-- The student rows whose measure and six keys are all good.
-- uses: resolved_rows
SELECT *
FROM (
    SELECT source_id, if(category = 'matriculados_primer_curso', 'primer_curso', category) AS tipo_evento,
           institucion_id, programa_id, geografia_ies_id, geografia_programa_id, sexo_id, tiempo_id, measure AS cantidad
    FROM resolved_rows
    WHERE source = 0
)
WHERE COLUMNS(*) IS NOT NULL
