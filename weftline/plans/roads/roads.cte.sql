roads AS (FROM road_edges WHERE src IS NOT NULL AND dst IS NOT NULL AND isfinite(weight))
