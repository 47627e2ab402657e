WITH
{{members}},
weighted AS (
    SELECT id, element, length(bin(
        (SELECT count(DISTINCT id) FROM members) // count(*) OVER (PARTITION BY element)
    )) AS weight
    FROM members
),
totals AS (SELECT id, sum(weight) AS total FROM weighted GROUP BY id),
pairs AS (
    SELECT a.id AS id1, b.id AS id2, sum(a.weight) AS shared
    FROM weighted a JOIN weighted b ON a.element = b.element AND a.id < b.id
    GROUP BY ALL
)
SELECT id1, id2, shared / (a.total + b.total - shared) AS similarity
FROM pairs JOIN totals a ON a.id = id1 JOIN totals b ON b.id = id2
WHERE 5 * shared >= 3 * (a.total + b.total - shared)
