WITH outside AS (FROM coords_raw WHERE NOT ({{in_box}})),
guesses AS (
    SELECT row_id, lat AS given_lat, lon AS given_lon, 'swapped' AS slip, lon AS y, lat AS x FROM outside
    UNION ALL SELECT row_id, lat, lon, 'lat_sign', -lat, lon FROM outside
    UNION ALL SELECT row_id, lat, lon, 'lon_sign', lat, -lon FROM outside
),
points AS (SELECT DISTINCT * FROM (SELECT y AS lat, x + 0 AS lon FROM guesses) WHERE {{in_box}}),
{{nearest}}
SELECT row_id, given_lat, given_lon, slip, lat, lon, postcode, distance_m
FROM guesses JOIN nearest ON y = lat AND x = lon
WHERE postcode IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY distance_m, slip) = 1
