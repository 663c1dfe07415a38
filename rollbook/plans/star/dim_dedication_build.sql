-- The first labels of each pair of working time and contract, in their canonical spellings.
-- uses: unified_rows
WITH records AS (
    SELECT id, ints['id_tiempo_de_dedicacion'] AS id_tiempo_dedicacion, ints['id_tipo_de_contrato'] AS id_tipo_contrato,
           coalesce(labels['tiempo_de_dedicacion_del_docente'], 'sin informacion') AS working_time,
           coalesce(labels['tipo_de_contrato_del_docente'], 'sin informacion') AS contract
    FROM unified_rows
    WHERE source = 1 AND id_tiempo_dedicacion IS NOT NULL AND id_tipo_contrato IS NOT NULL
), working_times AS (
    SELECT unnest(['Tiempo Completo o Exclusiva', 'Medio Tiempo', 'Catedra', 'Sin informacion']) AS spelling
), contracts AS (
    SELECT unnest([
        'Termino Indefinido', 'Termino Fijo', 'Horas (profesores de catedra)', 'Ocasional', 'Ad honorem',
        'Sin informacion'
    ]) AS spelling
)
SELECT row_number() OVER (ORDER BY id_tiempo_dedicacion, id_tipo_contrato) AS id,
       id_tiempo_dedicacion, coalesce(working_times.spelling, working_time) AS tiempo_dedicacion,
       id_tipo_contrato, coalesce(contracts.spelling, contract) AS tipo_contrato
FROM (SELECT DISTINCT ON (id_tiempo_dedicacion, id_tipo_contrato) * FROM records ORDER BY id)
LEFT JOIN working_times ON lower(working_times.spelling) = working_time
LEFT JOIN contracts ON lower(contracts.spelling) = contract
