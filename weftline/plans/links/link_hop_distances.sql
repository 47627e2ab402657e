WITH RECURSIVE
{{links}},
outward(node, hops) USING KEY (node) AS (
    SELECT min(node), 0 FROM nodes
    UNION ALL
    SELECT DISTINCT dst, hops + 1 FROM outward JOIN links ON src = node
    WHERE dst NOT IN (SELECT node FROM recurring.outward)
),
inward(node, hops) USING KEY (node) AS (
    SELECT min(node), 0 FROM nodes
    UNION ALL
    SELECT DISTINCT src, hops + 1 FROM inward JOIN links ON dst = node
    WHERE src NOT IN (SELECT node FROM recurring.inward)
)
SELECT node, outward.hops AS hops_from, inward.hops AS hops_to
FROM nodes LEFT JOIN outward USING (node) LEFT JOIN inward USING (node)
