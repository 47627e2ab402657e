WITH
{{links}},
first_seen AS (
    SELECT src, dst, min(seen_at)::DATE AS seen_on FROM sightings WHERE seen_at IS NOT NULL
    GROUP BY src, dst
)
SELECT dst AS node, seen_on, count(*) AS n_new,
    sum(count(*)) OVER (PARTITION BY dst ORDER BY seen_on)::BIGINT AS n_total
FROM first_seen
GROUP BY dst, seen_on
