WITH
{{reported_pairs}}
SELECT id1, id2, n_shared::INTEGER AS n_shared, n_shared / n_either AS similarity
FROM reported
WHERE n_shared > 0 AND 5 * n_shared >= n_either
