WITH
{{links}},
incoming(node, n, d) AS (SELECT dst, count(*), count(DISTINCT src) FROM sightings GROUP BY dst),
outgoing(node, n, d) AS (SELECT src, count(*), count(DISTINCT dst) FROM sightings GROUP BY src)
SELECT node,
    coalesce(incoming.n, 0) AS in_links, coalesce(outgoing.n, 0) AS out_links,
    coalesce(incoming.d, 0) AS in_neighbors, coalesce(outgoing.d, 0) AS out_neighbors
FROM incoming FULL JOIN outgoing USING (node)
