-- The most complete record of each programme code.
-- uses: unified_rows
WITH records AS (
    SELECT id AS source_id,
           ints['codigo_snies_del_programa'] AS codigo_snies_programa, labels['programa_academico'] AS nombre_programa,
           ints['id_nivel_academico'] AS id_nivel_academico, labels['nivel_academico'] AS nivel_academico,
           ints['id_nivel_de_formacion'] AS id_nivel_formacion, labels['nivel_de_formacion'] AS nivel_formacion,
           ints['id_metodologia'] AS id_metodologia, labels['metodologia'] AS metodologia,
           ints['id_area'] AS id_area, labels['area_de_conocimiento'] AS area_conocimiento,
           ints['id_nucleo'] AS id_nucleo, labels['nucleo_basico_del_conocimiento_nbc'] AS nucleo_basico,
           list_count([id_nivel_academico, id_nivel_formacion, id_metodologia, id_area, id_nucleo])
               + list_count([nivel_academico, nivel_formacion, metodologia, area_conocimiento, nucleo_basico]) AS filled
    FROM unified_rows
    WHERE source = 0 AND codigo_snies_programa IS NOT NULL AND nombre_programa IS NOT NULL
)
SELECT row_number() OVER (ORDER BY codigo_snies_programa) AS id, * EXCLUDE (source_id, filled)
FROM (SELECT DISTINCT ON (codigo_snies_programa) * FROM records ORDER BY filled DESC, source_id)
