WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]'
    )), '[^\x20\x09]+') AS words
    FROM documents
),
counts AS MATERIALIZED (
    SELECT lang, phrase, count(*) AS f
    FROM (
        SELECT lang, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS phrase
        FROM pieces, range(1, 4) sizes(size)
    )
    GROUP BY ALL
),
totals AS (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(phrase) = 1 GROUP BY lang),
candidates AS (SELECT lang, phrase, f AS a FROM counts WHERE len(phrase) > 1 AND f >= 10),
inner_phrases AS (
    SELECT lang, unnest([phrase[1:2], phrase[2:3]]) AS phrase, a FROM candidates WHERE len(phrase) = 3
),
cuts AS (
    SELECT *, unnest(range(1, len(phrase))) AS k
    FROM candidates c
    WHERE NOT EXISTS (
        FROM inner_phrases i WHERE i.lang = c.lang AND i.phrase = c.phrase AND 100 * i.a >= 50 * c.a
    )
),
scored AS (
    SELECT c.lang, array_to_string(c.phrase, ' ') AS phrase, a, head.f AS l, tail.f AS r,
        (1000000::HUGEINT * a * a // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM cuts c
    JOIN counts head ON head.lang = c.lang AND head.phrase = c.phrase[1:k]
    JOIN counts tail ON tail.lang = c.lang AND tail.phrase = c.phrase[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN totals USING (lang)
QUALIFY rank <= 2000
