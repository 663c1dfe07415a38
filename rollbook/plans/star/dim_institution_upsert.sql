-- The stored institutions merged with the delivered ones.
-- uses: dim_institution_build
WITH merged AS (
    SELECT kept.id AS stored_id, codigo_ies,
           coalesce(sent.codigo_ies_padre, kept.codigo_ies_padre) AS codigo_ies_padre,
           coalesce(sent.nombre_ies, kept.nombre_ies) AS nombre_ies,
           coalesce(sent.principal_o_seccional, kept.principal_o_seccional) AS principal_o_seccional,
           coalesce(sent.id_sector_ies, kept.id_sector_ies) AS id_sector_ies,
           coalesce(sent.sector_ies, kept.sector_ies) AS sector_ies,
           coalesce(sent.id_caracter, kept.id_caracter) AS id_caracter,
           coalesce(sent.caracter_ies, kept.caracter_ies) AS caracter_ies
    FROM wh_institucion kept FULL JOIN (FROM dim_institution_build WHERE codigo_ies != 0) sent USING (codigo_ies)
), unchanged AS (
    SELECT * FROM merged
    INTERSECT
    SELECT id, codigo_ies, codigo_ies_padre, nombre_ies, principal_o_seccional, id_sector_ies, sector_ies, id_caracter,
           caracter_ies
    FROM wh_institucion
)
SELECT coalesce(
           stored_id,
           (SELECT coalesce(max(id), 0) FROM wh_institucion)
               + row_number() OVER (PARTITION BY stored_id ORDER BY codigo_ies)
       ) AS id,
       * EXCLUDE (stored_id),
       CASE
           WHEN stored_id IS NULL THEN 'insert'
           WHEN stored_id IN (SELECT stored_id FROM unchanged) THEN 'keep'
           ELSE 'update'
       END AS action
FROM merged
