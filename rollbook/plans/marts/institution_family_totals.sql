-- Each institution's top parent, found one link at a time, and its family's enrolment.
WITH RECURSIVE walks AS (
    SELECT codigo_ies AS origin, [codigo_ies] AS path, codigo_ies_padre AS parent FROM wh_institucion
    UNION ALL
    SELECT origin, list_append(path, codigo_ies), codigo_ies_padre
    FROM walks JOIN wh_institucion ON codigo_ies = parent
    WHERE NOT list_contains(path, codigo_ies)
), rooted AS (
    SELECT origin AS codigo_ies,
           if(list_contains(path, parent), list_min(path[list_position(path, parent):]), path[-1]) AS root_codigo_ies,
           (list_position(path, root_codigo_ies) - 1)::INTEGER AS depth
    FROM walks
    QUALIFY len(path) = max(len(path)) OVER (PARTITION BY origin)
), own AS (
    SELECT codigo_ies, coalesce(sum(cantidad), 0)::BIGINT AS own_total
    FROM wh_institucion i LEFT JOIN wh_estudiantes ON i.id = institucion_id AND tipo_evento = 'matriculados'
    GROUP BY ALL
)
SELECT *, count(*) OVER relatives AS family_size, (sum(own_total) OVER relatives)::BIGINT AS family_total
FROM rooted JOIN own USING (codigo_ies)
WINDOW relatives AS (PARTITION BY root_codigo_ies)
