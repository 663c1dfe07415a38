-- Violations of required columns, unique ids, unique keys and allowed values in the warehouse.
WITH all_rows (table_name, id, business_key, required, allowed) AS (
    SELECT 'wh_estudiantes', id,
           (tipo_evento, institucion_id, programa_id, geografia_ies_id, geografia_programa_id, sexo_id,
           tiempo_id)::VARCHAR,
           tipo_evento || id || institucion_id || programa_id || geografia_ies_id || geografia_programa_id || sexo_id
               || tiempo_id || cantidad || created_at,
           tipo_evento IN ('inscritos', 'admitidos', 'matriculados', 'primer_curso', 'graduados')
    FROM wh_estudiantes
    UNION ALL
    SELECT 'wh_institucion', id, codigo_ies::VARCHAR, nombre_ies || id || codigo_ies || created_at || updated_at, true
    FROM wh_institucion
    UNION ALL
    SELECT 'wh_programa', id, codigo_snies_programa::VARCHAR,
           nombre_programa || id || codigo_snies_programa || created_at || updated_at, true
    FROM wh_programa
    UNION ALL
    SELECT 'wh_geografia', id, codigo_municipio::VARCHAR,
           nombre_departamento || nombre_municipio || id || codigo_departamento || codigo_municipio || created_at
               || updated_at,
           true
    FROM wh_geografia
    UNION ALL
    SELECT 'wh_tiempo', id, (ano, semestre)::VARCHAR, ano_semestre || id || ano || semestre || created_at || updated_at,
           semestre IN (1, 2)
    FROM wh_tiempo
    UNION ALL
    SELECT 'wh_sexo', id, id_sexo::VARCHAR, sexo || id || id_sexo || created_at || updated_at, true FROM wh_sexo
), counts AS (
    SELECT table_name, count(*) - count(required) AS not_null, count(*) - count(DISTINCT [id]) AS unique_id,
           count(*) - count(DISTINCT [business_key]) AS unique_key,
           CASE WHEN table_name IN ('wh_estudiantes', 'wh_tiempo')
               THEN count(*) FILTER (allowed IS NOT TRUE) END AS domain
    FROM all_rows
    GROUP BY table_name
)
SELECT *, violations = 0 AS passed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name)) INTO NAME check_name VALUE violations)
