WITH
{{prefixes}}
SELECT DISTINCT a.id AS id1, b.id AS id2
FROM prefixes a JOIN prefixes b ON a.element = b.element AND a.id < b.id
WHERE 5 * least(a.size, b.size) >= 4 * greatest(a.size, b.size)
