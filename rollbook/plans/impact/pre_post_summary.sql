-- Each sector's mean before 2022 and from 2022-S2 on.
-- uses: enrolment_by_sector
SELECT tipo_evento, sector, (count(*) FILTER (ano < 2022))::INTEGER AS n_pre,
       (count(*) FILTER ([ano, semestre] >= [2022, 2]))::INTEGER AS n_post,
       avg(total) FILTER (ano < 2022) AS mean_pre, avg(total) FILTER ([ano, semestre] >= [2022, 2]) AS mean_post,
       CASE WHEN mean_pre > 0 THEN 100 * (mean_post - mean_pre) / mean_pre END AS change_pct
FROM enrolment_by_sector
WHERE sector IS NOT NULL
GROUP BY tipo_evento, sector
