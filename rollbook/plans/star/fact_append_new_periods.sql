-- Each kind and period after appending the delivered facts of those that were not stored.
-- uses: fact_students_load, dim_period_build
WITH facts AS (
    SELECT tipo_evento, ano, semestre, cantidad, true AS is_stored
    FROM wh_estudiantes JOIN wh_tiempo t ON t.id = tiempo_id
    UNION ALL
    SELECT tipo_evento, ano, semestre, cantidad, false
           FROM fact_students_load JOIN dim_period_build t ON t.id = tiempo_id
), judged AS (
    SELECT *, is_stored = bool_or(is_stored) OVER (PARTITION BY tipo_evento, ano, semestre) AS counts FROM facts
)
SELECT tipo_evento, ano, semestre, if(bool_or(is_stored), 'keep', 'append') AS action,
       count(*) FILTER (NOT counts) AS rows_skipped, count(*) FILTER (counts) AS row_count,
       (sum(cantidad) FILTER (counts))::BIGINT AS total
FROM judged
GROUP BY ALL
