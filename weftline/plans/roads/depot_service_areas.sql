WITH RECURSIVE
{{from_each_depot}}
SELECT origin AS depot, budget, count(*) AS n_nodes, avg(dist) AS avg_dist
FROM best JOIN (VALUES (15), (30), (60), (120)) budgets(budget) ON dist <= budget
GROUP BY ALL
