WITH neighbors AS (
    SELECT src, dst FROM link_edges WHERE src <> dst
    UNION
    SELECT dst, src FROM link_edges WHERE src <> dst
),
degrees AS (SELECT src AS node, count(*) AS degree FROM neighbors GROUP BY src),
pairs AS (
    SELECT src AS node1, dst AS node2, a.degree + b.degree AS degrees,
        if(a.degree < b.degree, src, dst) AS quiet, if(a.degree < b.degree, dst, src) AS busy
    FROM neighbors JOIN degrees a ON a.node = src JOIN degrees b ON b.node = dst
    WHERE src < dst
),
counted AS (
    SELECT node1, node2, degrees, count(theirs.dst) AS n_shared
    FROM pairs
    JOIN neighbors ours ON ours.src = quiet
    LEFT JOIN neighbors theirs ON theirs.src = busy AND theirs.dst = ours.dst
    GROUP BY ALL
)
SELECT node1, node2, n_shared, n_shared / (degrees - n_shared) AS similarity FROM counted
