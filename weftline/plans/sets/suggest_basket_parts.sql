WITH members AS (
    SELECT DISTINCT l_orderkey AS id, l_partkey AS element FROM lineitem WHERE l_partkey IS NOT NULL
),
{{overlaps}},
baskets AS (SELECT id, list(element) AS parts FROM members GROUP BY id),
partners AS (
    SELECT unnest([id1, id2]) AS id, unnest([id2, id1]) AS partner
    FROM overlapping
    WHERE 2 * n_shared >= n_either
),
offers AS (
    SELECT partners.id, list(partner ORDER BY partner) AS others, flatten(list(parts)) AS offered
    FROM partners JOIN baskets ON baskets.id = partner
    GROUP BY partners.id
)
SELECT id AS order_key, others AS similar_orders,
    list_sort([part FOR part IN list_distinct(offered) IF NOT list_contains(parts, part)])
        AS suggested_parts
FROM offers JOIN baskets USING (id)
