parsed_sets AS (
    SELECT try_cast(regexp_extract(pieces[1], '^[+-]?[0-9]+$') AS BIGINT) AS id,
        pieces[2:] AS elements
    FROM (SELECT regexp_extract_all(line, '[^ ]+') AS pieces FROM set_lines)
    WHERE id IS NOT NULL
),
members AS (SELECT DISTINCT id, unnest(elements) AS element FROM parsed_sets)
