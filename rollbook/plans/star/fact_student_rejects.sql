-- The refused student rows with all their reasons.
-- uses: resolved_rows, fact_students_load
SELECT source_id, category,
       list_filter([
           CASE WHEN measure IS NULL THEN 'measure' END,
           CASE WHEN institucion_id IS NULL THEN 'institution' END,
           CASE WHEN programa_id IS NULL THEN 'programme' END,
           CASE WHEN geografia_ies_id IS NULL THEN 'institution_place' END,
           CASE WHEN geografia_programa_id IS NULL AND ints['codigo_del_municipio_programa'] != 0
               THEN 'programme_place' END,
           CASE WHEN sexo_id IS NULL THEN 'sex' END,
           CASE WHEN tiempo_id IS NULL THEN 'period' END
       ], lambda reason: reason IS NOT NULL) AS reasons
FROM resolved_rows ANTI JOIN fact_students_load USING (source_id)
WHERE source = 0
