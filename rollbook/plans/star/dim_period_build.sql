-- The distinct valid half-years.
-- uses: unified_rows
SELECT row_number() OVER (ORDER BY ano, semestre) AS id, ano, semestre, ano || '-' || semestre AS ano_semestre
FROM (SELECT DISTINCT ano, ints['semestre'] AS semestre FROM unified_rows)
WHERE ano IS NOT NULL AND semestre IN (1, 2)
