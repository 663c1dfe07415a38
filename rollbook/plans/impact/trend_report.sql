-- Each sector's points with their change against one and two rows before.
-- uses: enrolment_by_sector
SELECT tipo_evento, sector, ano, semestre, t, total,
       100 * (total / nullif(lag(total, 1) OVER series, 0) - 1) AS var_pct_sem,
       100 * (total / nullif(lag(total, 2) OVER series, 0) - 1) AS var_pct_anual
FROM enrolment_by_sector
WHERE sector IS NOT NULL
WINDOW series AS (PARTITION BY tipo_evento, sector ORDER BY t)
