WITH
{{parsed_roads}}
SELECT line_id,
    CASE WHEN ok THEN 'ok' WHEN len(fields) > 0 THEN 'malformed' ELSE 'blank' END AS status,
    if(ok, edge_id, NULL) AS edge_id,
    if(ok, src, NULL) AS src,
    if(ok, dst, NULL) AS dst,
    if(ok, weight, NULL) AS weight
FROM parsed_roads
