-- The four standard checks after each run, computed afresh from all rows received until then.
-- uses: raw_rows, raw_arrivals
WITH so_far AS (
    SELECT unnest(range(run, 4))::INTEGER AS run, category, cells FROM raw_rows JOIN raw_arrivals USING (source, id)
), totals AS (
    SELECT run, category, count(*) AS n_rows, count(*) - count(DISTINCT cells) AS n_duplicates FROM so_far GROUP BY ALL
), filled AS (
    SELECT run, category, column_name, count(*) AS n_values
    FROM (SELECT run, category, unnest(cells, recursive := true) FROM so_far)
    GROUP BY ALL
), shapes AS (
    SELECT run, category, n_rows, n_duplicates, count(column_name) AS n_columns,
           coalesce(list(column_name ORDER BY column_name) FILTER (2 * n_values < n_rows), []) AS sparse
    FROM totals LEFT JOIN filled USING (run, category)
    GROUP BY run, category, n_rows, n_duplicates
)
SELECT run, category, 'null_threshold' AS check_name, len(sparse) AS observed, len(sparse) = 0 AS passed,
       sparse AS failing_columns
FROM shapes
UNION ALL SELECT run, category, 'not_empty', n_rows, n_rows > 0, [] FROM shapes
UNION ALL SELECT run, category, 'no_duplicate_rows', n_duplicates, n_duplicates = 0, [] FROM shapes
UNION ALL SELECT run, category, 'min_columns', n_columns, n_columns >= 2, [] FROM shapes
