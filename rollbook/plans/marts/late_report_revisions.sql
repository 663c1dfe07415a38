-- Each head count as it was known after every month in which facts of it were loaded.
-- uses: sector_facts
WITH dated AS (
    SELECT *, date_trunc('month', created_at)::DATE AS load_month,
           date_trunc('month', min(created_at) OVER (PARTITION BY tipo_evento, ano, semestre, institucion_id)) AS since
    FROM sector_facts
),
months AS (
    SELECT tipo_evento, sector, ano, semestre, load_month, sum(cantidad)::BIGINT AS added,
           count(DISTINCT institucion_id) FILTER (since = load_month) AS first_reports,
           count(DISTINCT institucion_id) FILTER (since < load_month) AS revised_reports
    FROM dated
    GROUP BY ALL
)
SELECT tipo_evento, sector, ano, semestre, load_month, added,
       (sum(added) OVER (figure ORDER BY load_month))::BIGINT AS known_total,
       100 * known_total::DOUBLE / nullif(sum(added) OVER figure, 0) AS known_pct,
       first_reports, revised_reports
FROM months
WINDOW figure AS (PARTITION BY tipo_evento, sector, ano, semestre)
