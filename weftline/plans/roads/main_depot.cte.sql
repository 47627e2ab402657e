-- Needs `edges`. The smallest depot, if it is on an edge.
origins AS (
    FROM (SELECT min(node_id) AS node FROM depots)
    WHERE node IN (SELECT src FROM edges UNION SELECT dst FROM edges)
)
