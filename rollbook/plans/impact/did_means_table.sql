-- Mean totals by sector and before or after, with their differences.
-- uses: sector_lines
WITH means AS (
    SELECT tipo_evento,
           avg(total) FILTER (sector = 'Oficial' AND NOT post) AS public_pre,
           avg(total) FILTER (sector = 'Oficial' AND post) AS public_post,
           avg(total) FILTER (sector = 'Privada' AND NOT post) AS private_pre,
           avg(total) FILTER (sector = 'Privada' AND post) AS private_post
    FROM sector_lines
    GROUP BY ALL
)
SELECT *, mean_post - mean_pre AS change
FROM (
    SELECT tipo_evento, unnest(['Oficial', 'Privada', 'difference']) AS row_label,
           unnest([public_pre, private_pre, public_pre - private_pre]) AS mean_pre,
           unnest([public_post, private_post, public_post - private_post]) AS mean_post
    FROM means
)
