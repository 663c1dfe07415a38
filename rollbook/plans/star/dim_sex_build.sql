-- The first label of each sex code, in its canonical spelling.
-- uses: unified_rows
WITH first_seen AS (
    SELECT ints['id_sexo'] AS id_sexo, first(labels['sexo'] ORDER BY source, id) AS label
    FROM unified_rows
    WHERE source IN (0, 1) AND ints['id_sexo'] IS NOT NULL AND labels['sexo'] IS NOT NULL
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY id_sexo) AS id, id_sexo,
       CASE
           WHEN label IN ('hombre', 'masculino') THEN 'Masculino'
           WHEN label IN ('mujer', 'femenino') THEN 'Femenino'
           WHEN label IN ('no binario', 'trans', 'no informa', 'sin informacion') THEN upper(label[1]) || label[2:]
           ELSE label
       END AS sexo
FROM first_seen
