WITH RECURSIVE
{{from_each_depot}},
cells AS (
    SELECT node AS from_depot, unnest((SELECT list(node) FROM origins)) AS to_depot FROM origins
)
SELECT from_depot, to_depot, dist, hops
FROM cells LEFT JOIN best ON origin = from_depot AND node = to_depot
