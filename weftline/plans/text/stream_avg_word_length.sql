WITH lines AS (FROM corpus_lines),
{{words}}
SELECT letter, count(*) AS n_words, avg(utf16_length) AS avg_len FROM words GROUP BY letter
