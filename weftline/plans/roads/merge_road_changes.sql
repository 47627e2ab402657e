WITH
{{changed_roads}}
SELECT edge_id, src, dst, weight FROM changed_roads
