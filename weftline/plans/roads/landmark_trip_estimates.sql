WITH outbound AS (
WITH RECURSIVE
{{from_each_depot}}
FROM best
),
inbound AS (
WITH RECURSIVE
{{roads}},
edges AS (SELECT dst AS src, src AS dst, weight FROM roads),
origins AS (SELECT node_id AS node FROM depots),
{{best_routes}}
FROM best
),
estimates AS (
    SELECT request_id, inbound.dist + outbound.dist AS estimate, inbound.origin AS via_depot
    FROM route_requests
    JOIN inbound ON inbound.node = pickup
    JOIN outbound ON outbound.node = dropoff AND outbound.origin = inbound.origin
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY estimate, via_depot) = 1
)
SELECT request_id, estimate, via_depot FROM route_requests LEFT JOIN estimates USING (request_id)
