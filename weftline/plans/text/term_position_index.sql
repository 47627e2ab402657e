WITH lines AS (SELECT DISTINCT line_id, article_id, text FROM corpus_lines),
{{terms}},
occurrences AS (
    SELECT line_id, article_id, unnest(term_list) AS term,
        generate_subscripts(term_list, 1) AS place
    FROM line_terms
)
SELECT term, line_id, article_id, list(place::INTEGER ORDER BY place) AS positions
FROM occurrences
GROUP BY ALL
