WITH RECURSIVE
{{roads}},
edges AS (SELECT src, dst, min(weight) AS weight FROM roads WHERE src <> dst GROUP BY ALL),
passages AS (
    SELECT src AS node
    FROM (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges)
    WHERE src NOT IN (SELECT node_id FROM depots)
    GROUP BY src
    HAVING count(*) = 2
),
walks(route, weight) AS (
    SELECT [src, dst], weight FROM edges
    UNION ALL
    SELECT list_append(route, dst), walks.weight + edges.weight
    FROM walks
    JOIN passages ON node = route[-1]
    JOIN edges ON src = node
    WHERE dst <> route[-2] AND node <> route[1]
)
SELECT route[1] AS src, route[2] AS next_node, route[-1] AS dst, weight, route
FROM walks
WHERE (src NOT IN (FROM passages) AND dst NOT IN (FROM passages))
    OR (src = dst AND src = list_min(route))
