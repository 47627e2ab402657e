WITH members AS (
    SELECT DISTINCT l_orderkey AS id, l_partkey AS element FROM lineitem WHERE l_partkey IS NOT NULL
),
{{overlaps}}
SELECT id1, id2, similarity FROM overlapping WHERE 2 * n_shared >= n_either
