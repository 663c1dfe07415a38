-- Every unified row's record of its institution, with the number of attributes that it fills.
-- uses: unified_rows
SELECT source, id AS source_id,
       ints['codigo_de_la_institucion'] AS codigo_ies, ints['ies_padre'] AS codigo_ies_padre,
       labels['institucion_de_educacion_superior_ies'] AS nombre_ies,
       labels['principal_o_seccional'] AS principal_o_seccional,
       ints['id_sector_ies'] AS id_sector_ies, labels['sector_ies'] AS sector_ies,
       ints['id_caracter'] AS id_caracter, labels['caracter_ies'] AS caracter_ies,
       (
           list_count([codigo_ies, codigo_ies_padre, id_sector_ies, id_caracter])
           + list_count([nombre_ies, principal_o_seccional, sector_ies, caracter_ies])
       )::INTEGER AS completeness
FROM unified_rows
WHERE codigo_ies IS NOT NULL AND nombre_ies IS NOT NULL
