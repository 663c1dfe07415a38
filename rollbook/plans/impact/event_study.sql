-- The public-private gap of each period less that of the last period before the policy.
-- uses: enrolment_by_sector
WITH gaps AS (
    SELECT tipo_evento, ano, semestre, t, treated.total - control.total AS gap
    FROM enrolment_by_sector treated JOIN enrolment_by_sector control USING (tipo_evento, ano, semestre, t)
    WHERE treated.sector = 'Oficial' AND control.sector = 'Privada'
), bases AS (
    SELECT tipo_evento, t AS base_t, gap AS base_gap
    FROM gaps SEMI JOIN (SELECT tipo_evento, t - 1 AS t FROM enrolment_by_sector WHERE periodo = '2022-S2')
        USING (tipo_evento, t)
)
SELECT tipo_evento, ano, semestre, t, gap - base_gap AS coef, t < base_t AS pre_treatment
FROM gaps JOIN bases USING (tipo_evento)
WHERE t != base_t
