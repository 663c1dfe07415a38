-- The first complete record of each municipality, as an institution's or as a programme's place.
-- uses: unified_rows
WITH places (seen, codigo_departamento, nombre_departamento, codigo_municipio, nombre_municipio) AS (
    SELECT [source, id, 1], ints['codigo_del_departamento_ies'], labels['departamento_de_domicilio_de_la_ies'],
           ints['codigo_del_municipio_ies'], labels['municipio_de_domicilio_de_la_ies']
    FROM unified_rows
    UNION ALL
    SELECT [source, id, 2], ints['codigo_del_departamento_programa'], labels['departamento_de_oferta_del_programa'],
           ints['codigo_del_municipio_programa'], labels['municipio_de_oferta_del_programa']
    FROM unified_rows
    WHERE source = 0
)
SELECT row_number() OVER (ORDER BY codigo_municipio) AS id, * EXCLUDE (seen)
FROM (SELECT DISTINCT ON (codigo_municipio) * FROM places WHERE COLUMNS(*) IS NOT NULL ORDER BY seen)
