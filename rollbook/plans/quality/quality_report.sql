-- The four standard checks of each raw category.
-- uses: raw_rows, category_columns
WITH shapes AS (
    SELECT category, any_value(n_rows) AS n_rows, any_value(n_duplicates) AS n_duplicates,
           count(column_name) AS n_columns,
           coalesce(list(column_name ORDER BY column_name) FILTER (2 * null_count > row_count), []) AS sparse
    FROM (SELECT category, count(*) AS n_rows, count(*) - count(DISTINCT cells) AS n_duplicates
        FROM raw_rows GROUP BY ALL)
    LEFT JOIN category_columns USING (category)
    GROUP BY category
)
SELECT category, 'null_threshold' AS check_name, len(sparse) AS observed, len(sparse) = 0 AS passed,
       sparse AS failing_columns
FROM shapes
UNION ALL SELECT category, 'not_empty', n_rows, n_rows > 0, [] FROM shapes
UNION ALL SELECT category, 'no_duplicate_rows', n_duplicates, n_duplicates = 0, [] FROM shapes
UNION ALL SELECT category, 'min_columns', n_columns, n_columns >= 2, [] FROM shapes
