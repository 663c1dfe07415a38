-- Every unified row with its non-zero measure and the id that each of its codes finds.
-- uses: unified_rows, dim_institution_build, dim_programme_build, dim_geography_build, dim_period_build
-- uses: dim_sex_build, dim_staff_level_build, dim_dedication_build
SELECT source, r.id AS source_id, category, r.ano, ints, nullif(ints['measure'], 0) AS measure,
       institution.id AS institucion_id, programme.id AS programa_id, seat.id AS geografia_ies_id,
       campus.id AS geografia_programa_id, sex.id AS sexo_id, degree.id AS nivel_formacion_docente_id,
       dedication.id AS dedicacion_docente_id, half_year.id AS tiempo_id
FROM unified_rows r
LEFT JOIN dim_institution_build institution ON codigo_ies = nullif(ints['codigo_de_la_institucion'], 0)
LEFT JOIN dim_programme_build programme ON codigo_snies_programa = nullif(ints['codigo_snies_del_programa'], 0)
LEFT JOIN dim_geography_build seat ON seat.codigo_municipio = nullif(ints['codigo_del_municipio_ies'], 0)
LEFT JOIN dim_geography_build campus
    ON campus.codigo_municipio = coalesce(nullif(ints['codigo_del_municipio_programa'], 0), seat.codigo_municipio)
LEFT JOIN dim_sex_build sex ON id_sexo = nullif(ints['id_sexo'], 0)
LEFT JOIN dim_staff_level_build degree
    ON id_nivel_formacion_docente = nullif(ints['id_maximo_nivel_de_formacion_del_docente'], 0)
LEFT JOIN dim_dedication_build dedication
    ON id_tiempo_dedicacion = nullif(ints['id_tiempo_de_dedicacion'], 0)
    AND id_tipo_contrato = nullif(ints['id_tipo_de_contrato'], 0)
LEFT JOIN dim_period_build half_year ON half_year.ano = nullif(r.ano, 0) AND semestre = rounded_half
