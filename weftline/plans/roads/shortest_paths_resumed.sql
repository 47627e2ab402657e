WITH RECURSIVE
{{from_main_depot}}
SELECT node, dist, hops, route FROM best
