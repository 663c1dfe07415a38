-- The unified student rows in one typed layout.
-- uses: distinct_student_rows
SELECT id AS source_id, copies, if(category = 'matriculados_primer_curso', 'primer_curso', category) AS tipo_evento,
       ints['codigo_de_la_institucion'] AS codigo_ies, ints['codigo_snies_del_programa'] AS codigo_programa,
       ints['codigo_del_municipio_ies'] AS municipio_ies, ints['codigo_del_municipio_programa'] AS municipio_programa,
       ints['id_sexo'] AS id_sexo, ano, ints['semestre'] AS semestre, ints['measure'] AS cantidad
FROM distinct_student_rows
