WITH RECURSIVE
{{links}},
pages AS (
    SELECT node, count(dst) AS n_targets, count(*) OVER () AS n_pages
    FROM nodes LEFT JOIN links ON src = node
    GROUP BY node
),
scores(iteration, node, n_targets, n_pages, score) AS (
    SELECT 0, node, n_targets, n_pages, 1 / n_pages FROM pages
    UNION ALL
    SELECT iteration + 1, node, n_targets, n_pages, 0.15 / n_pages + 0.85 * (
        coalesce(received, 0) + sum(if(n_targets = 0, score, 0)) OVER () / n_pages
    )
    FROM scores LEFT JOIN (
        SELECT dst AS node, sum(score / n_targets) AS received
        FROM scores JOIN links ON src = scores.node
        GROUP BY dst
    ) USING (node)
    WHERE iteration < 10
)
SELECT node, score FROM scores WHERE iteration = 10
