WITH
{{members}},
{{overlaps}},
neighbors AS (
    SELECT unnest([id1, id2]) AS set_id, unnest([id2, id1]) AS neighbor_id, similarity
    FROM overlapping
    WHERE 2 * n_shared >= n_either
)
SELECT set_id,
    row_number() OVER (PARTITION BY set_id ORDER BY similarity DESC, neighbor_id)::INTEGER AS place,
    neighbor_id, similarity
FROM neighbors
QUALIFY place <= 3
