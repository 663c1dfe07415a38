-- The filled raw rows without leftovers. Maps by column name give each cell as an integer and as a label,
-- with aliases filled in and the row's head count under 'measure'. Copies share a signature and a year.
-- uses: cleaned_cells, text_numbers
WITH cells AS (
    SELECT cleaned_cells.*, truncated, rounded
    FROM cleaned_cells LEFT JOIN text_numbers ON text = cleaned
    WHERE cleaned IS NOT NULL AND NOT ends_with(tabla, '_unified')
), stand_ins (column_name, stands_for, choice, only_in) AS (
    VALUES ('id_caracter_ies', 'id_caracter', 1, NULL),
           ('codigo_del_municipio', 'codigo_del_municipio_ies', 1, NULL),
           ('cdigo_del_municipio_programa', 'codigo_del_municipio_programa', 1, NULL),
           ('sexo_del_docente', 'sexo', 1, NULL),
           ('tipo_de_contrato', 'tipo_de_contrato_del_docente', 1, NULL),
           ('inscritos', 'measure', 1, '0 inscritos'),
           ('inscripciones_2018', 'measure', 2, '0 inscritos'),
           ('admitidos', 'measure', 1, '0 admitidos'),
           ('admisiones_2018', 'measure', 2, '0 admitidos'),
           ('matriculados', 'measure', 1, '0 matriculados'),
           ('matriculados_2018', 'measure', 2, '0 matriculados'),
           ('matriculados_primer_curso', 'measure', 1, '0 matriculados_primer_curso'),
           ('primer_curso', 'measure', 2, '0 matriculados_primer_curso'),
           ('primer_curso_2018', 'measure', 3, '0 matriculados_primer_curso'),
           ('primer_curso_2019', 'measure', 4, '0 matriculados_primer_curso'),
           ('graduados', 'measure', 1, '0 graduados'),
           ('no_de_docentes', 'measure', 1, '1'),
           ('docentes', 'measure', 2, '1'),
           ('total', 'measure', 1, '2')
), chosen AS (
    SELECT *
    FROM (
        SELECT *, column_name AS stands_for, 0 AS choice FROM cells
        UNION ALL
        SELECT cells.*, stands_for, choice
        FROM cells JOIN stand_ins USING (column_name)
        WHERE only_in IS NULL OR only_in = if(source = 0, '0 ' || category, source::VARCHAR)
    )
    QUALIFY choice = min(choice) OVER (PARTITION BY source, id, stands_for)
)
SELECT source, id, category,
       coalesce(
           max(truncated) FILTER (stands_for = 'ano'), try_cast(regexp_extract(tabla, '[_-]([0-9]{4})$', 1) AS BIGINT)
       ) AS ano,
       max(rounded) FILTER (stands_for = 'semestre') AS rounded_half,
       list((column_name, cleaned) ORDER BY column_name) FILTER (choice = 0 AND column_name != 'ano') AS signature,
       map_from_entries(list((stands_for, truncated))) AS ints,
       map_from_entries(list((stands_for, label))) AS labels
FROM chosen
GROUP BY source, id, category, tabla
