-- The head count per event kind, sector and half-year.
-- uses: sector_facts
SELECT tipo_evento, sector, ano, semestre, periodo,
       (dense_rank() OVER (PARTITION BY tipo_evento ORDER BY ano, semestre))::INTEGER AS t,
       sum(cantidad)::BIGINT AS total
FROM sector_facts
GROUP BY tipo_evento, sector, ano, semestre, periodo
