-- Needs `nodes(node)` and `links(src, dst)`. Each node's smallest connected node.
neighbors AS (SELECT src, dst FROM links UNION SELECT dst, src FROM links),
components(node, component) USING KEY (node) AS (
    SELECT node, node FROM nodes
    UNION ALL
    SELECT neighbors.dst, min(changed.component)
    FROM components changed
    JOIN neighbors ON neighbors.src = changed.node
    JOIN recurring.components known ON known.node = neighbors.dst
    WHERE changed.component < known.component
    GROUP BY neighbors.dst
)
