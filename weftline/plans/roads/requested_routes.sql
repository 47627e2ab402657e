WITH RECURSIVE
{{roads}},
edges AS (FROM roads),
origins AS (
    SELECT DISTINCT depot AS node FROM route_requests
    WHERE depot IN (SELECT src FROM edges UNION SELECT dst FROM edges)
),
{{best_routes}}
SELECT request_id, dist, hops, route
FROM route_requests LEFT JOIN best ON origin = depot AND node = pickup
