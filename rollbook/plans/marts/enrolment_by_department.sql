-- Enrolled students per department, sector and half-year.
-- uses: sector_facts
SELECT codigo_departamento, nombre_departamento, sector, ano, semestre, periodo, sum(cantidad)::BIGINT AS total
FROM sector_facts JOIN wh_geografia g ON g.id = geografia_ies_id
WHERE tipo_evento = 'matriculados'
GROUP BY ALL
