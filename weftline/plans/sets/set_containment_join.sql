WITH
{{members}},
{{overlaps}}
SELECT id1 AS inner_id, id2 AS outer_id, n_shared / size1 AS containment
FROM overlapping WHERE 10 * n_shared >= 9 * size1
UNION ALL
SELECT id2, id1, n_shared / size2
FROM overlapping WHERE 10 * n_shared >= 9 * size2
