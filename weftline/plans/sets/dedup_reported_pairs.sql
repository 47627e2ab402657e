SELECT least(r.id1, r.id2) AS id1, greatest(r.id1, r.id2) AS id2, max(score) AS score
FROM pair_reports r
WHERE r.id1 IS NOT NULL AND r.id2 IS NOT NULL AND isfinite(score)
GROUP BY ALL
