-- Each distinct raw text with its cleaned form, its label and its display form.
-- uses: raw_cells
WITH texts AS (
    SELECT value AS raw_value, count(*) AS occurrences,
           regexp_replace(value, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS stripped
    FROM raw_cells
    GROUP BY value
), forms AS (
    SELECT *, regexp_extract_all(stripped, '(?s).') AS letters,
           translate(lower(stripped), 'áéíóúàèìòùäëïöüñ', 'aeiouaeiouaeioun') AS folded,
           nullif(regexp_replace(folded, '[\s\v\x85\pZ]{2,}', ' ', 'g'), '') AS cleaned,
           CASE WHEN cleaned NOT IN ('nan', 'none') THEN cleaned END AS label
    FROM texts
)
SELECT raw_value, occurrences, cleaned, label,
       CASE
           WHEN label IS NULL THEN NULL
           WHEN regexp_matches(stripped, '\p{Lu}') AND NOT regexp_matches(stripped, '\p{Ll}') THEN array_to_string(
               list_transform(letters, lambda c, i: if(i > 1 AND regexp_matches(letters[i - 1], '\pL'), lower(c), c)),
               ''
           )
           ELSE stripped
       END AS display_text
FROM forms
