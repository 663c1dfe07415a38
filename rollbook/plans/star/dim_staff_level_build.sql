-- The first label of each degree code, in its canonical spelling.
-- uses: unified_rows
WITH records AS (
    SELECT id, ints['id_maximo_nivel_de_formacion_del_docente'] AS code,
           labels['maximo_nivel_de_formacion_del_docente'] AS label
    FROM unified_rows
    WHERE source = 1 AND code IS NOT NULL AND label IS NOT NULL
)
SELECT row_number() OVER (ORDER BY code) AS id, code AS id_nivel_formacion_docente,
       CASE
           WHEN label = 'universitario' THEN 'Universitaria'
           WHEN label = 'tecnologico' THEN 'Tecnologica'
           WHEN label = 'docente sin titulo' THEN 'Docente sin titulo'
           WHEN label IN (
               'posdoctorado', 'doctorado', 'maestria', 'universitaria', 'tecnologica', 'especializacion universitaria',
               'especializacion tecnico profesional', 'especializacion tecnologica',
               'especializacion medico quirurgica', 'formacion tecnica profesional'
           ) THEN array_to_string([upper(word[1]) || word[2:] FOR word IN string_split(label, ' ')], ' ')
           ELSE label
       END AS nivel_formacion_docente
FROM (SELECT DISTINCT ON (code) * FROM records ORDER BY id)
