WITH lines AS (
    SELECT DISTINCT false AS is_query, line_id, article_id AS id, text FROM corpus_lines
    UNION ALL
    SELECT true, NULL, item_id, text FROM benchmark
),
{{terms}},
uses AS (
    SELECT id AS article_id, term, count(*) AS f
    FROM (SELECT id, unnest(term_list) AS term FROM line_terms WHERE NOT is_query)
    GROUP BY ALL
),
articles AS (
    SELECT article_id, sum(f) / avg(sum(f)) OVER () AS relative_length, count(*) OVER () AS n_articles
    FROM uses
    GROUP BY article_id
),
holders AS (SELECT term, count(*)::DOUBLE AS n FROM uses GROUP BY term),
scores AS (
    SELECT id AS item_id, article_id, sum(
        ln(1 + (n_articles - n + 0.5) / (n + 0.5))
        * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * relative_length))
    ) AS score
    FROM terms JOIN uses USING (term) JOIN holders USING (term) JOIN articles USING (article_id)
    WHERE is_query
    GROUP BY ALL
)
SELECT item_id,
    row_number() OVER (PARTITION BY item_id ORDER BY round(score, 6) DESC, article_id)::INTEGER AS place,
    article_id, score
FROM scores
QUALIFY place <= 10
