-- A fact is appended by the first run that has seen its row, or a copy, and a usable record of each of its keys.
-- uses: conformed_rows, fact_students_load, fact_staff_load, fact_admin_load
WITH arrivals (source, id, loaded_at) AS (
    SELECT 0, id, loaded_at FROM raw_estudiantes
    UNION ALL SELECT 1, id, loaded_at FROM raw_docentes
    UNION ALL SELECT 2, id, loaded_at FROM raw_administrativos
), received AS (
    SELECT *, least(greatest(year(loaded_at) - 2022, 1), 3) AS run,
           min(least(greatest(year(loaded_at) - 2022, 1), 3)) OVER (PARTITION BY category, ano, signature) AS first_run
    FROM conformed_rows JOIN arrivals USING (source, id)
), mentions (source, id, run, dimension, described, sought, usable) AS (
    SELECT source, id, run, 'institution', [ints['codigo_de_la_institucion']] AS code, code,
           labels['institucion_de_educacion_superior_ies'] IS NOT NULL FROM received
    UNION ALL
    SELECT source, id, run, 'place', [ints['codigo_del_municipio_ies']] AS code, code,
           ints['codigo_del_departamento_ies'] || labels['departamento_de_domicilio_de_la_ies']
           || labels['municipio_de_domicilio_de_la_ies'] IS NOT NULL FROM received
    UNION ALL
    SELECT source, id, run, 'place', [nullif(ints['codigo_del_municipio_programa'], 0)] AS code, code,
           code[1] || ints['codigo_del_departamento_programa']::VARCHAR || labels['departamento_de_oferta_del_programa']
           || labels['municipio_de_oferta_del_programa'] IS NOT NULL FROM received WHERE source = 0
    UNION ALL
    SELECT source, id, run, 'programme', [ints['codigo_snies_del_programa']] AS code, code,
           labels['programa_academico'] IS NOT NULL FROM received WHERE source = 0
    UNION ALL
    SELECT source, id, run, 'period', [ano, ints['semestre']], [ano, rounded_half], true FROM received
    UNION ALL
    SELECT source, id, run, 'sex', [ints['id_sexo']] AS code, code, labels['sexo'] IS NOT NULL
    FROM received WHERE source < 2
    UNION ALL
    SELECT source, id, run, 'degree', [ints['id_maximo_nivel_de_formacion_del_docente']] AS code, code,
           labels['maximo_nivel_de_formacion_del_docente'] IS NOT NULL FROM received WHERE source = 1
), keys_known AS (
    SELECT source, id, max(known_in) AS keys_run
    FROM mentions
    JOIN (SELECT dimension, described AS sought, min(run) AS known_in FROM mentions WHERE usable GROUP BY ALL)
        USING (dimension, sought)
    GROUP BY ALL
), facts (source, fact_table, id, amount) AS (
    SELECT 0, 'fact_estudiantes', source_id, cantidad FROM fact_students_load
    UNION ALL SELECT 1, 'fact_docentes', source_id, cantidad_docentes FROM fact_staff_load
    UNION ALL SELECT 2, 'fact_administrativos', source_id, total FROM fact_admin_load
)
SELECT greatest(first_run, keys_run)::INTEGER AS run, fact_table, ints['codigo_de_la_institucion'] AS codigo_ies, ano,
       rounded_half::BIGINT AS semestre, count(*) AS row_count, sum(amount)::BIGINT AS total
FROM facts JOIN received USING (source, id) JOIN keys_known USING (source, id)
GROUP BY 1, 2, 3, 4, 5
