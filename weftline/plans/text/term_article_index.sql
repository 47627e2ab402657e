WITH lines AS (FROM corpus_lines),
{{terms}}
SELECT term, count(*) AS n_articles, list(article_id ORDER BY article_id) AS article_ids
FROM (SELECT DISTINCT term, article_id FROM terms)
GROUP BY term
