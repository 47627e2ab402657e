WITH counts AS (SELECT src, dst, count(*) AS n FROM link_edges GROUP BY ALL)
SELECT there.src AS node1, there.dst AS node2, there.n AS n_forward, back.n AS n_backward
FROM counts there JOIN counts back ON there.src = back.dst AND there.dst = back.src
WHERE there.src < there.dst
