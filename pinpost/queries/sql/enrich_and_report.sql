WITH {{delivered_points}},
{{nearest}},
results AS (FROM nearest)
{{top_ten}}
