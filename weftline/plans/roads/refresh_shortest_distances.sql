WITH earlier AS (
WITH RECURSIVE
{{from_main_depot}}
SELECT node, dist AS old_dist FROM best
),
later AS (
WITH RECURSIVE
{{changed_roads}},
edges AS (FROM changed_roads),
{{main_depot}},
{{best_routes}}
SELECT node, dist AS new_dist FROM best
)
SELECT node, old_dist, new_dist FROM earlier FULL JOIN later USING (node)
