WITH old_graph AS (
    WITH RECURSIVE
    links AS (
        SELECT DISTINCT src, dst
        FROM link_edges
        WHERE src IS NOT NULL AND dst IS NOT NULL
            AND (seen_at IS NULL OR seen_at < TIMESTAMP '2024-03-04')
    ),
    nodes AS (SELECT src AS node FROM links UNION SELECT dst FROM links),
    {{components}}
    FROM components
),
new_graph AS (
    WITH RECURSIVE
    {{links}},
    {{components}}
    FROM components
)
SELECT node, old_graph.component AS old_component, new_graph.component AS new_component,
    count(*) OVER (PARTITION BY new_graph.component) AS new_size
FROM new_graph LEFT JOIN old_graph USING (node)
