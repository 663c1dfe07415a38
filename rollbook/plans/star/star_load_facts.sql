-- What became of the unified rows of each fact table and category.
-- uses: resolved_rows, fact_students_load, fact_staff_load, fact_admin_load
WITH facts (source, source_id, amount) AS (
    SELECT 0, source_id, cantidad FROM fact_students_load
    UNION ALL SELECT 1, source_id, cantidad_docentes FROM fact_staff_load
    UNION ALL SELECT 2, source_id, total FROM fact_admin_load
), needs (source, fact_table, own_codes) AS (
    VALUES (0, 'fact_estudiantes', ['codigo_snies_del_programa', 'id_sexo']),
           (1, 'fact_docentes', [
               'id_sexo', 'id_maximo_nivel_de_formacion_del_docente', 'id_tiempo_de_dedicacion', 'id_tipo_de_contrato'
           ]),
           (2, 'fact_administrativos', [])
), judged AS (
    SELECT *, ano IS NOT NULL AND list_has_all(
               map_keys(ints), own_codes || ['measure', 'semestre', 'codigo_de_la_institucion',
               'codigo_del_municipio_ies']
           ) AS complete
    FROM resolved_rows JOIN needs USING (source) LEFT JOIN facts USING (source, source_id)
)
SELECT fact_table, category, count(*) AS rows_read, count(*) FILTER (NOT complete) AS incomplete,
       count(*) FILTER (complete AND measure IS NULL) AS bad_measure,
       count(*) FILTER (complete AND measure IS NOT NULL AND amount IS NULL) AS unresolved,
       count(amount) AS inserted, coalesce(sum(amount), 0)::BIGINT AS total
FROM judged
GROUP BY ALL
