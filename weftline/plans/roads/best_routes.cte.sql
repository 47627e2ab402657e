-- Needs `edges(src, dst, weight)` and `origins(node)`, with no negative cycle in reach.
best(origin, node, dist, hops, route) USING KEY (origin, node) AS (
    SELECT node, node, 0::DOUBLE, 0, [node] FROM origins
    UNION ALL
    SELECT origin, dst, offer.dist, offer.hops, offer.route
    FROM (
        SELECT changed.origin, dst, min({
            'dist': changed.dist + weight,
            'hops': changed.hops + 1,
            'route': list_append(changed.route, dst)
        }) AS offer
        FROM best changed
        JOIN edges ON src = changed.node
        LEFT JOIN recurring.best known ON known.origin = changed.origin AND known.node = dst
        WHERE known.dist IS NULL OR changed.dist + weight < known.dist
        GROUP BY changed.origin, dst
    )
)
