-- Enrolled students per teacher and per office worker, for each institution and half-year.
-- uses: fact_students_load, fact_staff_load, fact_admin_load
SELECT codigo_ies, ano, semestre, matriculados, docentes, administrativos,
       CASE WHEN docentes > 0 THEN matriculados / docentes END AS students_per_teacher,
       CASE WHEN administrativos > 0 THEN matriculados / administrativos END AS students_per_admin
FROM (
    SELECT institucion_id, tiempo_id, sum(cantidad)::BIGINT AS matriculados
    FROM fact_students_load
    WHERE tipo_evento = 'matriculados'
    GROUP BY ALL
)
FULL JOIN (SELECT institucion_id, tiempo_id, sum(cantidad_docentes)::BIGINT AS docentes
    FROM fact_staff_load GROUP BY ALL)
    USING (institucion_id, tiempo_id)
FULL JOIN (SELECT institucion_id, tiempo_id, sum(total)::BIGINT AS administrativos FROM fact_admin_load GROUP BY ALL)
    USING (institucion_id, tiempo_id)
JOIN dim_institution_build i ON i.id = institucion_id
JOIN dim_period_build t ON t.id = tiempo_id
