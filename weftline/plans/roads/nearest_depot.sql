WITH RECURSIVE
{{from_each_depot}}
SELECT node, origin AS depot, dist
FROM best
QUALIFY row_number() OVER (PARTITION BY node ORDER BY dist, origin) = 1
