-- Whether two lines fit each sector's series better than one.
-- uses: sector_lines
WITH sums AS (
    SELECT tipo_evento, sector, points_before::INTEGER AS n_pre, points_after::INTEGER AS n_post,
           sum((total - pooled) ** 2) AS one_line, sum((total - fitted) ** 2) AS two_lines, count(*) - 4 AS degrees
    FROM sector_lines
    GROUP BY ALL
)
SELECT tipo_evento, sector, n_pre, n_post,
       CASE WHEN least(n_pre, n_post) >= 3 AND two_lines > 1e-9
           THEN (one_line - two_lines) / 2 / (two_lines / degrees) END AS f_stat,
       (degrees / (degrees + 2 * f_stat)) ** (degrees / 2) AS p_value, p_value < 0.05 AS significant
FROM sums
