-- Needs distinct `members(id, element)`. Every pair that shares an element, with no filter.
sizes AS (SELECT id, count(*) AS size FROM members GROUP BY id),
overlapping AS (
    SELECT id1, id2, n_shared, a.size AS size1, b.size AS size2,
        a.size + b.size - n_shared AS n_either,
        n_shared / (a.size + b.size - n_shared) AS similarity
    FROM (
        SELECT a.id AS id1, b.id AS id2, count(*) AS n_shared
        FROM members a JOIN members b ON a.element = b.element AND a.id < b.id
        GROUP BY ALL
    )
    JOIN sizes a ON a.id = id1
    JOIN sizes b ON b.id = id2
)
