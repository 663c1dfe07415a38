-- The student facts that have an institution and a period, with the institution's capitalised sector.
SELECT f.*, codigo_ies, nombre_ies, caracter_ies, upper(sector_ies[1]) || lower(sector_ies[2:]) AS sector,
       ano, semestre, ano || '-S' || semestre AS periodo
FROM wh_estudiantes f JOIN wh_institucion i ON i.id = institucion_id JOIN wh_tiempo t ON t.id = tiempo_id
