-- The public and private points with three least-squares lines: through their own side of 2022-S2,
-- through the earlier side, and through the whole series.
-- uses: enrolment_by_sector
SELECT *,
       regr_intercept(total, t) OVER side + t * regr_slope(total, t) OVER side AS fitted,
       regr_intercept(total, t) FILTER (NOT post) OVER series
           + t * regr_slope(total, t) FILTER (NOT post) OVER series AS counterfactual,
       regr_intercept(total, t) OVER series + t * regr_slope(total, t) OVER series AS pooled,
       count(*) FILTER (NOT post) OVER series AS points_before,
       count(*) FILTER (post) OVER series AS points_after,
       bool_or(ano = 2022 AND semestre = 2) OVER series
           AND points_before + points_after >= 5 AND least(points_before, points_after) >= 2 AS fittable
FROM (SELECT *, [ano, semestre] >= [2022, 2] AS post FROM enrolment_by_sector WHERE sector IN ('Oficial', 'Privada'))
WINDOW series AS (PARTITION BY tipo_evento, sector), side AS (PARTITION BY tipo_evento, sector, post)
