WITH
{{roads}}
SELECT src AS node, list({'dst': dst, 'weight': weight} ORDER BY dst, weight) AS out_edges
FROM roads
GROUP BY src
