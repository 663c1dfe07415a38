-- Each point against the line through the points before the policy.
-- uses: sector_lines
SELECT tipo_evento, sector, ano, semestre, t, post, total, fitted, counterfactual, total - counterfactual AS effect
FROM sector_lines
WHERE fittable
