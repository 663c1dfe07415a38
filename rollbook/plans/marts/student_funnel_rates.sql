-- The five student counts per sector and half-year, with admission and enrolment rates.
-- uses: enrolment_by_sector
SELECT sector, ano, semestre,
       max(total) FILTER (tipo_evento = 'inscritos') AS inscritos,
       max(total) FILTER (tipo_evento = 'admitidos') AS admitidos,
       max(total) FILTER (tipo_evento = 'matriculados') AS matriculados,
       max(total) FILTER (tipo_evento = 'primer_curso') AS primer_curso,
       max(total) FILTER (tipo_evento = 'graduados') AS graduados,
       100 * admitidos / nullif(inscritos, 0) AS tasa_admision,
       100 * matriculados / nullif(admitidos, 0) AS tasa_matriculacion
FROM enrolment_by_sector
GROUP BY sector, ano, semestre
