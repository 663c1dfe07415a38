-- The distinct student rows counted and summed per category and year.
-- uses: distinct_student_rows
SELECT category, ano, count(*) AS row_count, coalesce(sum(ints['measure']), 0)::BIGINT AS total
FROM distinct_student_rows
GROUP BY ALL
