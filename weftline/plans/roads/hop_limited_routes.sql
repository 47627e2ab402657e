-- Lists every route of at most four edges.
WITH RECURSIVE
{{roads}},
edges AS (SELECT DISTINCT src, dst, weight FROM roads),
{{main_depot}},
routes(node, dist, hops, route) AS (
    SELECT node, 0::DOUBLE, 0, [node] FROM origins
    UNION ALL
    SELECT dst, dist + weight, hops + 1, list_append(route, dst)
    FROM routes JOIN edges ON src = node
    WHERE hops < 4
)
SELECT node, dist, hops, route
FROM (SELECT src AS node FROM edges UNION SELECT dst FROM edges) LEFT JOIN routes USING (node)
QUALIFY row_number() OVER (PARTITION BY node ORDER BY dist, hops, route) = 1
