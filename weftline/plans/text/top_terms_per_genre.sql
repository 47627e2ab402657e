WITH lines AS (SELECT DISTINCT * FROM corpus_lines),
{{terms}},
counts AS (
    SELECT coalesce(genre, 'unfiled') AS genre, term, count(*) AS n_lines FROM terms GROUP BY ALL
)
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY n_lines DESC, term)::INTEGER AS place,
    term, n_lines
FROM counts
QUALIFY place <= 20
