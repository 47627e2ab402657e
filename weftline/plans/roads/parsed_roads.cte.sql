parsed_roads AS (
    SELECT line_id, fields,
        fields[1] AS edge_id,
        try_cast(regexp_extract(fields[2], '^[+-]?[0-9]+$') AS BIGINT) AS src,
        try_cast(regexp_extract(fields[3], '^[+-]?[0-9]+$') AS BIGINT) AS dst,
        try_cast(
            regexp_extract(fields[4], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
            AS DOUBLE
        ) AS weight,
        coalesce(src IS NOT NULL AND dst IS NOT NULL AND isfinite(weight), false) AS ok
    FROM (SELECT line_id, regexp_extract_all(line, '[^ \t\f]+') AS fields FROM road_lines)
)
