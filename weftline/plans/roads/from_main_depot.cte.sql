{{roads}},
edges AS (FROM roads),
{{main_depot}},
{{best_routes}}
