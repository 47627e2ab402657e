WITH
{{members}},
sizes AS (SELECT id, count(*) AS size FROM members GROUP BY id),
incoming AS (
    SELECT DISTINCT ON (change_id) change_id, set_id,
        list_distinct([e FOR e IN elements IF e <> '']) AS elements
    FROM set_changes
    WHERE NOT removed
),
matches AS (
    SELECT change_id, id AS match_id, count(*) / (own_size + size - count(*)) AS similarity
    FROM (
        SELECT change_id, set_id, len(elements) AS own_size, unnest(elements) AS element
        FROM incoming
    )
    JOIN members USING (element)
    JOIN sizes USING (id)
    WHERE id <> set_id
    GROUP BY change_id, id, own_size, size
    HAVING similarity >= 0.5
    QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY similarity DESC, id) = 1
)
SELECT change_id, match_id, similarity FROM incoming LEFT JOIN matches USING (change_id)
