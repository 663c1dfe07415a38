-- The size and the range of ids of each dimension.
-- uses: dim_institution_build, dim_programme_build, dim_geography_build, dim_period_build
-- uses: dim_sex_build, dim_staff_level_build, dim_dedication_build
SELECT 'dim_institucion' AS table_name, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id
FROM dim_institution_build
UNION ALL SELECT 'dim_geografia', count(*), min(id), max(id) FROM dim_geography_build
UNION ALL SELECT 'dim_programa', count(*), min(id), max(id) FROM dim_programme_build
UNION ALL SELECT 'dim_tiempo', count(*), min(id), max(id) FROM dim_period_build
UNION ALL SELECT 'dim_sexo', count(*), min(id), max(id) FROM dim_sex_build
UNION ALL SELECT 'dim_nivel_formacion_docente', count(*), min(id), max(id) FROM dim_staff_level_build
UNION ALL SELECT 'dim_dedicacion_docente', count(*), min(id), max(id) FROM dim_dedication_build
