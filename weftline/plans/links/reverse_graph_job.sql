WITH
{{parsed_links}}
SELECT dst AS node, string_agg(src::VARCHAR, ',' ORDER BY src) AS neighbors
FROM parsed_links
WHERE ok
GROUP BY dst
