WITH earlier AS (
WITH
{{members}},
{{overlaps}}
SELECT id1, id2, similarity AS old_similarity FROM overlapping WHERE 2 * n_shared >= n_either
),
later AS (
WITH
{{changed_records}},
members AS (SELECT set_id AS id, unnest(elements) AS element FROM changed_records),
{{overlaps}}
SELECT id1, id2, similarity AS new_similarity FROM overlapping WHERE 2 * n_shared >= n_either
)
SELECT id1, id2, old_similarity, new_similarity FROM earlier FULL JOIN later USING (id1, id2)
