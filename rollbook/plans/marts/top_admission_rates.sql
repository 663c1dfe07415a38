-- The twenty programme half-years with the highest admission rate, rounded in whole numbers.
WITH pairs AS (
    SELECT codigo_snies_programa, nombre_programa, ano, semestre, ano_semestre,
           sum(if(tipo_evento = 'inscritos', cantidad, 0))::BIGINT AS inscritos,
           sum(if(tipo_evento = 'admitidos', cantidad, 0))::BIGINT AS admitidos
    FROM wh_estudiantes JOIN wh_programa p ON p.id = programa_id JOIN wh_tiempo t ON t.id = tiempo_id
    GROUP BY ALL
), rates AS (
    SELECT *, sign(admitidos) * ((20000 * abs(admitidos) + inscritos) // (2 * inscritos)) AS hundredths
    FROM pairs
    WHERE inscritos > 0
)
SELECT (row_number() OVER (ORDER BY hundredths DESC, codigo_snies_programa, ano, semestre))::INTEGER AS ranking,
       codigo_snies_programa, nombre_programa, ano_semestre, inscritos, admitidos, hundredths / 100 AS tasa_admision_pct
FROM rates
QUALIFY ranking <= 20
