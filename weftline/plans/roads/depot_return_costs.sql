WITH there AS (
WITH RECURSIVE
{{from_main_depot}}
SELECT node, dist AS outward FROM best
),
back AS (
WITH RECURSIVE
{{roads}},
edges AS (SELECT dst AS src, src AS dst, weight FROM roads),
{{main_depot}},
{{best_routes}}
SELECT node, dist AS homeward FROM best
)
SELECT node, outward, homeward FROM there FULL JOIN back USING (node)
