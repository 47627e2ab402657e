WITH
{{parsed_sets}}
SELECT id AS set_id, list_sort(list_distinct(flatten(list(elements)))) AS elements,
    count(*) AS n_lines
FROM parsed_sets
GROUP BY id
