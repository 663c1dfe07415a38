-- Range, mean, spread and median of each category's head-count columns.
-- uses: raw_cells, category_columns, text_numbers, measure_columns
SELECT category, column_name, count(*) AS non_null_count, row_count - count(*) AS null_count,
       min(truncated) AS min_value, max(truncated) AS max_value, avg(truncated) AS mean,
       coalesce(stddev_samp(truncated), 0) AS std, median(truncated)::DOUBLE AS median
FROM raw_cells JOIN category_columns USING (category, column_name) JOIN text_numbers ON text = value
WHERE truncated IS NOT NULL
  AND (
      column_name IN ('auxiliar', 'tecnico', 'profesional', 'directivo')
      OR column_name IN (SELECT column_name FROM measure_columns)
  )
GROUP BY category, column_name, row_count
