-- The student facts counted and summed per event kind.
SELECT tipo_evento, count(*) AS fact_rows, sum(cantidad)::BIGINT AS total FROM wh_estudiantes GROUP BY ALL
