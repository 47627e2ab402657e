newest AS (
    FROM road_changes
    QUALIFY row_number() OVER (PARTITION BY edge_id ORDER BY changed_at DESC, change_id DESC) = 1
),
changed_roads AS (
    FROM (
        FROM road_edges ANTI JOIN newest USING (edge_id)
        UNION
        SELECT edge_id, src, dst, weight FROM newest WHERE NOT removed
    )
    WHERE src IS NOT NULL AND dst IS NOT NULL AND isfinite(weight)
)
