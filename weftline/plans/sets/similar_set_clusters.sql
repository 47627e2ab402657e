WITH RECURSIVE
{{members}},
{{overlaps}},
nodes AS (SELECT set_id AS node FROM set_records),
links AS (SELECT id1 AS src, id2 AS dst FROM overlapping WHERE 2 * n_shared >= n_either),
{{components}}
SELECT node AS set_id, component AS cluster_id,
    count(*) OVER (PARTITION BY component) AS cluster_size
FROM components
