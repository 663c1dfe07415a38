-- Each raw or cleaned text that is a number, read by the truncating and by the rounding rule.
-- uses: normalize_text_values
WITH texts AS (
    SELECT text, regexp_replace(replace(text, chr(65279), ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS bare
    FROM (SELECT raw_value AS text FROM normalize_text_values UNION SELECT cleaned FROM normalize_text_values)
), numbers AS (
    SELECT text, try_cast(bare AS DECIMAL(38, 18)) AS number
    FROM texts
    WHERE regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
)
SELECT text, try_cast(trunc(number) AS BIGINT) AS truncated,
       CASE WHEN NOT contains(text, chr(65279)) THEN try_cast(round(number) AS INTEGER) END AS rounded
FROM numbers
