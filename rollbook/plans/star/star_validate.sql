-- The orphans of each reference from the student facts.
WITH orphans (fk_column, dimension, dimension_rows, orphan_rows, orphan_keys) AS (
    SELECT 'institucion_id', 'wh_institucion', (SELECT count(*) FROM wh_institucion), count(*),
           count(DISTINCT institucion_id)
    FROM wh_estudiantes ANTI JOIN wh_institucion d ON d.id = institucion_id
    UNION ALL
    SELECT 'programa_id', 'wh_programa', (SELECT count(*) FROM wh_programa), count(*),
           count(DISTINCT programa_id)
    FROM wh_estudiantes ANTI JOIN wh_programa d ON d.id = programa_id
    UNION ALL
    SELECT 'geografia_ies_id', 'wh_geografia', (SELECT count(*) FROM wh_geografia), count(*),
           count(DISTINCT geografia_ies_id)
    FROM wh_estudiantes ANTI JOIN wh_geografia d ON d.id = geografia_ies_id
    UNION ALL
    SELECT 'geografia_programa_id', 'wh_geografia', (SELECT count(*) FROM wh_geografia), count(*),
           count(DISTINCT geografia_programa_id)
    FROM wh_estudiantes ANTI JOIN wh_geografia d ON d.id = geografia_programa_id
    UNION ALL
    SELECT 'sexo_id', 'wh_sexo', (SELECT count(*) FROM wh_sexo), count(*),
           count(DISTINCT sexo_id)
    FROM wh_estudiantes ANTI JOIN wh_sexo d ON d.id = sexo_id
    UNION ALL
    SELECT 'tiempo_id', 'wh_tiempo', (SELECT count(*) FROM wh_tiempo), count(*),
           count(DISTINCT tiempo_id)
    FROM wh_estudiantes ANTI JOIN wh_tiempo d ON d.id = tiempo_id
)
SELECT fk_column, dimension, (SELECT count(*) FROM wh_estudiantes) AS fact_rows, dimension_rows, orphan_rows,
       orphan_keys, orphan_rows = 0 AS passed
FROM orphans
