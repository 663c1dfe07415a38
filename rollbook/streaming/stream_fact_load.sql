-- Every filled student row, copies included, with the warehouse ids that its codes find.
-- uses: conformed_rows
SELECT r.id AS source_id, if(category = 'matriculados_primer_curso', 'primer_curso', category) AS tipo_evento,
       i.id AS institucion_id, p.id AS programa_id, seat.id AS geografia_ies_id, campus.id AS geografia_programa_id,
       s.id AS sexo_id, t.id AS tiempo_id, ints['measure'] AS cantidad,
       list_count([i.id, p.id, seat.id, campus.id, s.id, t.id, nullif(cantidad, 0)]) = 7 AS accepted
FROM conformed_rows r
LEFT JOIN wh_institucion i ON codigo_ies = nullif(ints['codigo_de_la_institucion'], 0)
LEFT JOIN wh_programa p ON codigo_snies_programa = nullif(ints['codigo_snies_del_programa'], 0)
LEFT JOIN wh_geografia seat ON seat.codigo_municipio = nullif(ints['codigo_del_municipio_ies'], 0)
LEFT JOIN wh_geografia campus
    ON campus.codigo_municipio = coalesce(nullif(ints['codigo_del_municipio_programa'], 0), seat.codigo_municipio)
LEFT JOIN wh_sexo s ON id_sexo = nullif(ints['id_sexo'], 0)
LEFT JOIN wh_tiempo t ON t.ano = nullif(r.ano, 0) AND semestre = rounded_half
WHERE source = 0
