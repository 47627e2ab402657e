WITH lines AS (SELECT DISTINCT * FROM corpus_lines),
{{words}}
SELECT line_id, word_no, article_id, word FROM words
