WITH lines AS (SELECT DISTINCT * FROM corpus_lines),
{{terms}},
members AS (SELECT term AS id, line_id AS element FROM terms),
{{overlaps}}
SELECT id1 AS term1, id2 AS term2, n_shared AS n_both, similarity
FROM overlapping
WHERE n_shared >= 5 AND 10 * n_shared >= n_either
