WITH
{{members}},
{{overlaps}}
SELECT id1, id2, similarity FROM overlapping WHERE 2 * n_shared >= n_either
