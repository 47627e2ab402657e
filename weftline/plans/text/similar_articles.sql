WITH lines AS (FROM corpus_lines),
{{terms}},
members AS (SELECT DISTINCT article_id AS id, term AS element FROM terms),
{{overlaps}}
SELECT id1, id2, similarity FROM overlapping WHERE 5 * n_shared >= 4 * n_either
