WITH RECURSIVE
{{parsed_roads}},
edges AS (FROM parsed_roads WHERE ok),
origins AS (SELECT DISTINCT 0::BIGINT AS node FROM edges WHERE 0 IN (src, dst)),
{{best_routes}}
SELECT node, dist, array_to_string(route, '->') AS route FROM best
