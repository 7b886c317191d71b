WITH names AS (
    SELECT unnest(['id', 'lat', 'lon', 'result_lat', 'result_lon', 'estado_api']) AS column_name,
           unnest(range(1, 7)) AS place
),
floats AS (
    SELECT column_name, [id, lat, lon, result_lat, result_lon, estado_api][place] AS v
    FROM stored_postcodes, names
),
{{float_profile}}
FROM profile
