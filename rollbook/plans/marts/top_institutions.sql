-- The five institution names with the most enrolled students.
SELECT (row_number() OVER (ORDER BY sum(cantidad) DESC, nombre_ies))::INTEGER AS ranking, nombre_ies,
       sum(cantidad)::BIGINT AS total
FROM wh_estudiantes JOIN wh_institucion i ON i.id = institucion_id
WHERE tipo_evento = 'matriculados'
GROUP BY nombre_ies
QUALIFY ranking <= 5
