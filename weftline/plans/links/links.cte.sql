sightings AS (FROM link_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
links AS (SELECT DISTINCT src, dst FROM sightings),
nodes AS (SELECT src AS node FROM links UNION SELECT dst FROM links)
