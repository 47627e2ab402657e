WITH
{{parsed_links}}
SELECT line_id,
    CASE WHEN ok THEN 'ok' WHEN regexp_matches(line, '[^ \t]') THEN 'malformed' ELSE 'blank' END
        AS status,
    if(ok, src, NULL) AS src,
    if(ok, dst, NULL) AS dst
FROM parsed_links
