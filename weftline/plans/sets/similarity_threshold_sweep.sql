WITH
{{members}},
{{overlaps}},
ends AS (
    SELECT unnest([id1, id2]) AS id, n_shared, n_either
    FROM overlapping
    WHERE 2 * n_shared >= n_either
)
SELECT threshold_pct::INTEGER AS threshold_pct, count(id) // 2 AS n_pairs,
    count(DISTINCT id) AS n_records
FROM range(50, 101, 10) thresholds(threshold_pct)
LEFT JOIN ends ON 100 * n_shared >= threshold_pct * n_either
GROUP BY threshold_pct
