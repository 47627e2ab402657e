WITH lines AS (SELECT DISTINCT * FROM corpus_lines),
{{terms}}
SELECT term, count(*) AS n_lines,
    min(written_at)::DATE AS first_on, max(written_at)::DATE AS last_on
FROM terms
GROUP BY term
