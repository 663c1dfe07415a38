-- Per run and category: a distinct row is added by the first run that receives any of its copies.
-- uses: conformed_rows, raw_arrivals
WITH sent AS (
    SELECT run, category, ano, signature, count(*) AS copies
    FROM conformed_rows JOIN raw_arrivals USING (source, id)
    GROUP BY ALL
)
SELECT run, category, sum(copies)::BIGINT AS rows_in, sum(copies - 1)::BIGINT AS duplicates,
       count(*) FILTER (first_run < run) AS received_before, count(*) FILTER (first_run = run) AS rows_added
FROM (SELECT *, min(run) OVER (PARTITION BY category, ano, signature) AS first_run FROM sent)
GROUP BY ALL
