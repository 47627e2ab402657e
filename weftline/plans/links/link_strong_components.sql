-- Mutual reachability. The busiest node's component is taken out first to keep the closure small.
WITH RECURSIVE
{{links}},
busiest AS (SELECT src AS node FROM links GROUP BY src ORDER BY count(*) DESC, src LIMIT 1),
downstream AS (FROM busiest UNION SELECT dst FROM downstream JOIN links ON src = node),
upstream AS (FROM busiest UNION SELECT src FROM upstream JOIN links ON dst = node),
core AS (SELECT node FROM downstream WHERE node IN (FROM upstream)),
outer_links AS (FROM links WHERE src NOT IN (FROM core) AND dst NOT IN (FROM core)),
reaches(origin, node) AS (
    SELECT node, node FROM nodes WHERE node NOT IN (FROM core)
    UNION
    SELECT origin, dst FROM reaches JOIN outer_links ON src = node
),
components AS (
    SELECT node, min(node) OVER () AS component FROM core
    UNION ALL
    SELECT there.origin, min(there.node)
    FROM reaches there JOIN reaches back ON back.origin = there.node AND back.node = there.origin
    GROUP BY there.origin
)
SELECT node, component, count(*) OVER (PARTITION BY component) AS component_size FROM components
