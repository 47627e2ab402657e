-- Each reported pair of different, known records, with its verdict and overlap.
sets AS (
    SELECT set_id, list_distinct([e FOR e IN coalesce(elements, []) IF e <> '']) AS elements
    FROM set_records
),
reported AS (
    SELECT id1, id2, is_match, len(list_intersect(a.elements, b.elements)) AS n_shared,
        len(a.elements) + len(b.elements) - n_shared AS n_either
    FROM (
        SELECT least(r.id1, r.id2) AS id1, greatest(r.id1, r.id2) AS id2, max(is_match) AS is_match
        FROM pair_reports r
        WHERE r.id1 <> r.id2
        GROUP BY ALL
    )
    JOIN sets a ON a.set_id = id1
    JOIN sets b ON b.set_id = id2
)
