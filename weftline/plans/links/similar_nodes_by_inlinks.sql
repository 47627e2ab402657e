WITH
{{links}},
members AS (SELECT dst AS id, src AS element FROM links),
{{overlaps}}
SELECT id1 AS node1, id2 AS node2, n_shared, similarity
FROM overlapping
WHERE n_shared >= 2 AND 2 * n_shared >= n_either
