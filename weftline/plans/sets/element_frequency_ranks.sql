WITH
{{members}}
SELECT element, count(*) AS freq, row_number() OVER (ORDER BY freq, element) - 1 AS element_rank
FROM members
GROUP BY element
