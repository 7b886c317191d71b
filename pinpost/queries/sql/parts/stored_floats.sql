names AS (
    FROM (VALUES (1, 'lat'), (2, 'lon'), (3, 'result_lat'), (4, 'result_lon')) AS t(place, column_name)
),
floats AS (
    SELECT id, column_name, [lat, lon, result_lat, result_lon][place] AS v FROM stored_postcodes, names
)
