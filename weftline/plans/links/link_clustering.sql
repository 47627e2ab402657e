WITH pairs AS (
    SELECT DISTINCT least(src, dst) AS low, greatest(src, dst) AS high
    FROM link_edges
    WHERE src <> dst
),
corners AS (
    SELECT unnest([a.low, b.low, a.high]) AS node
    FROM pairs a
    JOIN pairs b ON b.high = a.high
    JOIN pairs closing ON closing.low = a.low AND closing.high = b.low
),
degrees AS (
    SELECT node, count(*) AS n_neighbors FROM (SELECT unnest([low, high]) AS node FROM pairs)
    GROUP BY node
)
SELECT degrees.node, n_neighbors, count(corners.node) AS n_triangles,
    2 * n_triangles / nullif(n_neighbors * (n_neighbors - 1), 0) AS coefficient
FROM degrees LEFT JOIN corners ON corners.node = degrees.node
GROUP BY degrees.node, n_neighbors
