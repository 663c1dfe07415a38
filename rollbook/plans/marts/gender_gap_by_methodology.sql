-- Enrolled students per teaching mode, year and sex.
SELECT metodologia, ano, sexo, sum(cantidad)::BIGINT AS total
FROM wh_estudiantes
JOIN wh_programa p ON p.id = programa_id
JOIN wh_tiempo t ON t.id = tiempo_id
JOIN wh_sexo s ON s.id = sexo_id
WHERE tipo_evento = 'matriculados'
GROUP BY ALL
