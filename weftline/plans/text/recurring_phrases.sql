WITH RECURSIVE lines AS (SELECT DISTINCT line_id, text FROM corpus_lines),
{{terms}},
places AS MATERIALIZED (
    SELECT line_id, unnest(term_list) AS term, generate_subscripts(term_list, 1) AS place
    FROM line_terms
),
uses(line_id, start, n_terms, phrase, n_lines) AS (
    SELECT line_id, place, 1, term, 0::BIGINT FROM places
    UNION ALL
    SELECT uses.line_id, start, n_terms + 1, phrase || ' ' || term,
        count(DISTINCT uses.line_id) OVER (PARTITION BY phrase, term) AS n_holders
    FROM uses JOIN places ON places.line_id = uses.line_id AND place = start + n_terms
    QUALIFY n_holders >= 5
),
phrases AS (SELECT DISTINCT phrase, n_terms, n_lines FROM uses WHERE n_terms > 1),
fragments AS (
    SELECT unnest([regexp_replace(phrase, '^[^ ]+ ', ''), regexp_replace(phrase, ' [^ ]+$', '')]) AS phrase,
        n_lines
    FROM phrases
)
FROM phrases ANTI JOIN fragments USING (phrase, n_lines)
