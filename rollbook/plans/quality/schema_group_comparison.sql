-- Whether a column is common, partial or unique among the student and among the staff categories.
-- uses: raw_rows, category_columns, column_frequency
WITH members AS (
    SELECT category,
           CASE
               WHEN category IN ('inscritos', 'admitidos', 'matriculados', 'matriculados_primer_curso', 'graduados')
                   THEN 'students'
               WHEN category IN ('docentes', 'administrativos') THEN 'staff'
           END AS group_name,
           count(*) OVER (PARTITION BY group_name) AS group_size
    FROM (SELECT DISTINCT category FROM raw_rows)
)
SELECT group_name, column_name, list(category ORDER BY category) AS categories,
       CASE count(*) WHEN group_size THEN 'common' WHEN 1 THEN 'unique' ELSE 'partial' END AS presence, frequency
FROM members JOIN category_columns USING (category) JOIN column_frequency USING (column_name)
WHERE group_name IS NOT NULL AND group_size >= 2
GROUP BY group_name, column_name, group_size, frequency
