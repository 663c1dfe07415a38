-- The earlier trend past the policy date, one residual deviation up and down.
-- uses: sector_lines
WITH spread AS (
    SELECT tipo_evento, sector, stddev_samp(total - counterfactual) AS sigma
    FROM sector_lines
    WHERE NOT post AND points_before >= 2
    GROUP BY ALL
)
SELECT tipo_evento, sector, ano, semestre, total AS observed, counterfactual AS base, base + sigma AS optimistic,
       base - sigma AS adverse, total - base AS vs_base, sigma
FROM sector_lines JOIN spread USING (tipo_evento, sector)
WHERE post
