{{roads}},
edges AS (FROM roads),
origins AS (SELECT node_id AS node FROM depots),
{{best_routes}}
