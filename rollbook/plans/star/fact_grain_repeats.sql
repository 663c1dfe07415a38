-- Grains of the student facts that have more than one fact.
SELECT tipo_evento, institucion_id, programa_id, geografia_ies_id, geografia_programa_id, sexo_id, tiempo_id,
       count(*) AS fact_rows, count(DISTINCT cantidad) AS distinct_counts, min(id) AS first_id,
       sum(cantidad)::BIGINT AS total, (sum(cantidad) - arg_min(cantidad, id))::BIGINT AS excess
FROM wh_estudiantes
GROUP BY ALL
HAVING count(*) > 1
