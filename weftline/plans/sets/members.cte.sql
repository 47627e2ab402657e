members AS (
    SELECT DISTINCT id, element
    FROM (SELECT set_id AS id, unnest(elements) AS element FROM set_records)
    WHERE element <> ''
)
