WITH
{{members}},
{{overlaps}}
SELECT id1, id2, similarity FROM overlapping WHERE 5 * n_shared >= 4 * n_either
