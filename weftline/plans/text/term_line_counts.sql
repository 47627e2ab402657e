WITH lines AS (FROM corpus_lines),
{{terms}}
SELECT term, count(*) AS n_lines FROM terms GROUP BY term
