{{members}},
prefixes AS (
    SELECT element, id, count(*) OVER (PARTITION BY id)::INTEGER AS size
    FROM (SELECT *, count(*) OVER (PARTITION BY element) AS freq FROM members)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY freq, element)
        <= size - (4 * size + 4) // 5 + 1
)
