WITH lines AS (SELECT DISTINCT * FROM corpus_lines),
{{words}},
overall AS (SELECT letter, avg(utf16_length) AS corpus_avg_len FROM words GROUP BY letter)
SELECT coalesce(genre, 'unfiled') AS genre, letter, count(*) AS n_words,
    avg(utf16_length) AS avg_len, corpus_avg_len
FROM words JOIN overall USING (letter)
GROUP BY ALL
