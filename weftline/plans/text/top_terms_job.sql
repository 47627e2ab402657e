WITH lines AS (FROM corpus_lines),
{{terms}}
SELECT row_number() OVER (ORDER BY count(*) DESC, term)::INTEGER AS place, term, count(*) AS n_lines
FROM terms
GROUP BY term
QUALIFY place <= 100
