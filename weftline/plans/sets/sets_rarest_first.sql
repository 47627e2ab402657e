WITH
{{members}},
ordered AS (
    SELECT id AS set_id, list(element ORDER BY freq, element) AS elements
    FROM (SELECT *, count(*) OVER (PARTITION BY element) AS freq FROM members)
    GROUP BY id
)
SELECT set_id, coalesce(ordered.elements, []) AS elements
FROM set_records LEFT JOIN ordered USING (set_id)
