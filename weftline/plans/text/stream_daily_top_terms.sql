WITH lines AS (SELECT DISTINCT * FROM corpus_lines WHERE written_at IS NOT NULL),
{{terms}},
counts AS (SELECT written_at::DATE AS written_on, term, count(*) AS n_lines FROM terms GROUP BY ALL)
SELECT written_on,
    row_number() OVER (PARTITION BY written_on ORDER BY n_lines DESC, term)::INTEGER AS place,
    term, n_lines
FROM counts
QUALIFY place <= 10
