-- Graduates per year, field of study and the department where the programme is offered.
SELECT nombre_departamento, area_conocimiento, ano, sum(cantidad)::BIGINT AS graduados
FROM wh_estudiantes
JOIN wh_geografia g ON g.id = geografia_programa_id
JOIN wh_programa p ON p.id = programa_id
JOIN wh_tiempo t ON t.id = tiempo_id
WHERE tipo_evento = 'graduados'
GROUP BY ALL
