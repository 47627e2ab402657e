WITH lines AS (SELECT DISTINCT * FROM corpus_lines),
{{terms}},
uses AS (
    SELECT article_id, term, count(*) AS n_uses
    FROM (SELECT article_id, unnest(term_list) AS term FROM line_terms)
    GROUP BY ALL
),
scores AS (
    SELECT article_id, term, n_uses * ln(
        (SELECT count(DISTINCT article_id) FROM uses) / count(*) OVER (PARTITION BY term)
    ) AS score
    FROM uses
)
SELECT article_id,
    row_number() OVER (PARTITION BY article_id ORDER BY score DESC, term)::INTEGER AS place,
    term, score
FROM scores
QUALIFY place <= 5
