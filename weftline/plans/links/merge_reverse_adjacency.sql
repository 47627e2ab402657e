WITH
{{links}}
SELECT dst AS node, count(*) AS n_links, list(src ORDER BY src) AS neighbors
FROM sightings
GROUP BY dst
