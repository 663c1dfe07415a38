-- Enrolled students per institution, department and half-year.
-- uses: sector_facts
SELECT codigo_ies, nombre_ies, sector, caracter_ies, nombre_departamento, ano, semestre, periodo,
       (dense_rank() OVER (ORDER BY ano, semestre))::INTEGER AS t, sum(cantidad)::BIGINT AS total
FROM sector_facts JOIN wh_geografia g ON g.id = geografia_ies_id
WHERE tipo_evento = 'matriculados'
GROUP BY codigo_ies, nombre_ies, sector, caracter_ies, nombre_departamento, ano, semestre, periodo
