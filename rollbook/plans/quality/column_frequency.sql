-- The raw categories in which each column occurs.
-- uses: category_columns
SELECT column_name, list(category ORDER BY category) AS categories, count(*)::INTEGER AS frequency
FROM category_columns
GROUP BY column_name
