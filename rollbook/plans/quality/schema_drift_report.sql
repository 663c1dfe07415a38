-- Every column of a category in every year of it, compared with the year before.
-- uses: raw_rows, raw_arrivals
WITH dated AS (
    SELECT category, cells,
           coalesce(try_cast(regexp_extract(tabla, '[_-]([0-9]{4})$', 1) AS INTEGER), year(loaded_at))::INTEGER AS year
    FROM raw_rows JOIN raw_arrivals USING (source, id)
), filled AS (
    SELECT category, year, column_name, count(*) AS n_values
    FROM (SELECT category, year, unnest(cells, recursive := true) FROM dated)
    GROUP BY ALL
), grid AS (
    SELECT category, year, column_name, row_count, row_count - coalesce(n_values, 0) AS null_count,
           CASE WHEN n_values IS NULL THEN 'absent' WHEN 2 * n_values < row_count THEN 'sparse' ELSE 'full' END AS state
    FROM (SELECT category, year, count(*) AS row_count FROM dated GROUP BY ALL)
    JOIN (SELECT DISTINCT category, column_name FROM filled) USING (category)
    LEFT JOIN filled USING (category, year, column_name)
), compared AS (
    SELECT *, lag(state) OVER years AS state_before, count(*) FILTER (state != 'absent') OVER years AS years_present
    FROM grid
    WINDOW years AS (PARTITION BY category, column_name ORDER BY year)
)
SELECT category, year, column_name, row_count, null_count, 100 * null_count / row_count AS null_pct,
       CASE WHEN state = 'absent' THEN 'dropped'
            WHEN state_before IS NULL THEN 'initial'
            WHEN state_before = 'absent' THEN if(years_present = 1, 'added', 'returned')
            WHEN state_before = state THEN 'steady'
            ELSE if(state = 'sparse', 'thinned', 'recovered') END AS change
FROM compared
WHERE state != 'absent' OR state_before != 'absent'
