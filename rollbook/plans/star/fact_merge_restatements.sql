-- Each delivered grain with its latest count and the count stored before.
-- uses: fact_students_load
WITH delivered AS (
    SELECT tipo_evento, codigo_ies, codigo_snies_programa AS codigo_programa, seat.codigo_municipio AS municipio_ies,
           campus.codigo_municipio AS municipio_programa, id_sexo, ano, semestre,
           arg_max(cantidad, source_id) AS cantidad
    FROM fact_students_load
    JOIN dim_institution_build i ON i.id = institucion_id
    JOIN dim_programme_build p ON p.id = programa_id
    JOIN dim_geography_build seat ON seat.id = geografia_ies_id
    JOIN dim_geography_build campus ON campus.id = geografia_programa_id
    JOIN dim_sex_build s ON s.id = sexo_id
    JOIN dim_period_build t ON t.id = tiempo_id
    GROUP BY ALL
), earlier AS (
    SELECT tipo_evento, codigo_ies, codigo_snies_programa AS codigo_programa, seat.codigo_municipio AS municipio_ies,
           campus.codigo_municipio AS municipio_programa, id_sexo, ano, semestre, sum(cantidad)::BIGINT AS previous
    FROM wh_estudiantes
    JOIN wh_institucion i ON i.id = institucion_id
    JOIN wh_programa p ON p.id = programa_id
    JOIN wh_geografia seat ON seat.id = geografia_ies_id
    JOIN wh_geografia campus ON campus.id = geografia_programa_id
    JOIN wh_sexo s ON s.id = sexo_id
    JOIN wh_tiempo t ON t.id = tiempo_id
    GROUP BY ALL
)
SELECT *, CASE WHEN previous IS NULL THEN 'insert' WHEN previous = cantidad THEN 'same' ELSE 'update' END AS action
FROM delivered NATURAL LEFT JOIN earlier
