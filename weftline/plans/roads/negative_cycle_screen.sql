-- Starts every node at 0. A component holds a negative cycle if a distance in it still falls after
-- as many steps as it has nodes.
WITH RECURSIVE
{{roads}},
links AS (SELECT DISTINCT src, dst FROM roads),
nodes AS (SELECT src AS node FROM links UNION SELECT dst FROM links),
{{components}},
falling(node, component, n_nodes, dist, step) USING KEY (node) AS (
    SELECT node, component, count(*) OVER (PARTITION BY component), 0::DOUBLE, 0 FROM components
    UNION ALL
    SELECT dst, known.component, known.n_nodes, min(changed.dist + weight), max(changed.step) + 1
    FROM falling changed
    JOIN roads ON src = changed.node
    JOIN recurring.falling known ON known.node = dst
    WHERE changed.dist + weight < known.dist AND changed.step < changed.n_nodes
    GROUP BY dst, known.component, known.n_nodes
)
SELECT component, n_nodes, max(step) >= n_nodes AS has_negative_cycle
FROM falling
GROUP BY component, n_nodes
