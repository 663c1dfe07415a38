-- Goodness of fit of each sector's segmented regression.
-- uses: sector_lines
WITH sums AS (
    SELECT tipo_evento, sector, count(*) AS n, sum(residual ** 2) AS ssr, count(*) * var_pop(total) AS sst,
           sum((residual - previous) ** 2) AS steps, CASE WHEN ssr > 1e-9
               THEN n * (ln(2 * pi() * ssr / n) + 1) END AS deviance
    FROM (
        SELECT *, total - fitted AS residual,
               lag(total - fitted) OVER (PARTITION BY tipo_evento, sector ORDER BY t) AS previous
        FROM sector_lines
        WHERE fittable
    )
    GROUP BY tipo_evento, sector
)
SELECT tipo_evento, sector, n::INTEGER AS n_obs, 1 - ssr / nullif(sst, 0) AS r2,
       1 - (1 - r2) * (n - 1) / (n - 4) AS r2_adjusted, deviance + 8 AS aic, deviance + 4 * ln(n) AS bic,
       CASE WHEN deviance IS NOT NULL THEN steps / ssr END AS durbin_watson
FROM sums
