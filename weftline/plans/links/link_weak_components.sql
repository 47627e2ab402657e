WITH RECURSIVE
{{links}},
{{components}}
SELECT node, component, count(*) OVER (PARTITION BY component) AS component_size FROM components
