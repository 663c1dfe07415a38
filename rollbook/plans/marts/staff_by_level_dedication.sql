-- Teachers per half-year, highest degree, working time and contract type.
-- uses: fact_staff_load
SELECT ano_semestre, nivel_formacion_docente, tiempo_dedicacion, tipo_contrato,
       sum(cantidad_docentes)::BIGINT AS total_docentes
FROM fact_staff_load
JOIN dim_period_build t ON t.id = tiempo_id
JOIN dim_staff_level_build l ON l.id = nivel_formacion_docente_id
JOIN dim_dedication_build d ON d.id = dedicacion_docente_id
GROUP BY ALL
