WITH
{{members}}
SELECT id AS set_id, min(id) OVER copies AS keeper_id, count(*) OVER copies AS n_copies
FROM (SELECT id, list(element ORDER BY element) AS elements FROM members GROUP BY id)
WINDOW copies AS (PARTITION BY elements)
