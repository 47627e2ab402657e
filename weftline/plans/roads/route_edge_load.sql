WITH RECURSIVE
{{from_main_depot}}
SELECT route[step] AS src, route[step + 1] AS dst, count(*) AS n_routes
FROM (SELECT route, unnest(range(1, hops + 1)) AS step FROM best)
GROUP BY ALL
