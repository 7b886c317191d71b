WITH {{points}},
{{nearest}}
SELECT lat, lon, {{result_columns}} FROM nearest
