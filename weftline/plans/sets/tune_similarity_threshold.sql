WITH
{{reported_pairs}},
outcomes AS (
    SELECT threshold_pct::INTEGER AS threshold_pct,
        count(*) FILTER (is_match) AS tp,
        count(*) FILTER (NOT is_match) AS fp,
        (SELECT count(*) FROM reported WHERE is_match) - count(*) FILTER (is_match) AS fn
    FROM range(5, 101, 5) thresholds(threshold_pct)
    LEFT JOIN reported ON n_shared > 0 AND 100 * n_shared >= threshold_pct * n_either
    GROUP BY threshold_pct
)
SELECT *, if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1,
    row_number() OVER (ORDER BY f1 DESC, threshold_pct DESC) = 1 AS is_best
FROM outcomes
