WITH lines AS (SELECT DISTINCT * FROM corpus_lines),
{{terms}}
SELECT line_id, list_filter(term_list, lambda term, i: list_position(term_list, term) = i) AS terms
FROM line_terms
