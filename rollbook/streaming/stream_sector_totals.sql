-- Facts, totals and the latest load time per event kind, sector and half-year.
-- uses: sector_facts
SELECT tipo_evento, sector, ano, semestre, count(*) AS fact_rows, sum(cantidad)::BIGINT AS total,
       max(created_at) AS last_created_at
FROM sector_facts
GROUP BY ALL
