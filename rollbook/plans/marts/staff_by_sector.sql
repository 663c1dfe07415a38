-- Teachers per sector and half-year.
-- uses: fact_staff_load
SELECT upper(sector_ies[1]) || lower(sector_ies[2:]) AS sector, ano, semestre, ano || '-S' || semestre AS periodo,
       sum(cantidad_docentes)::BIGINT AS total_docentes
FROM fact_staff_load JOIN dim_institution_build i ON i.id = institucion_id JOIN dim_period_build t ON t.id = tiempo_id
GROUP BY ALL
