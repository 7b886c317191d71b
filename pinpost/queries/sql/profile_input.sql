WITH {{raw_values}},
names AS (SELECT unnest(['lat', 'lon']) AS column_name),
floats AS (FROM raw_values),
{{float_profile}}
FROM profile
