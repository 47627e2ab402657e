parsed_links AS (
    SELECT line_id, line,
        try_cast(split_part(edge, chr(9), 1) AS BIGINT) AS src,
        try_cast(split_part(edge, chr(9), 2) AS BIGINT) AS dst,
        src IS NOT NULL AND dst IS NOT NULL AS ok
    FROM (
        SELECT *, regexp_extract(line, '^[+-]?[0-9]+\t[+-]?[0-9]+(\t|$)') AS edge FROM link_lines
    )
)
