WITH {{points}},
{{nearest}},
found AS (
    SELECT lat, lon,
           min(if(postcode IS NULL, NULL, {'distance_m': {{haversine}}, 'postcode': postcode})) AS best
    FROM (SELECT lat, lon FROM nearest WHERE postcode IS NULL) LEFT JOIN sites ON true
    GROUP BY lat, lon
)
SELECT lat, lon, best.postcode AS postcode, best.distance_m AS distance_m,
       (SELECT min(100 << step) FROM range(1, 20) AS t(step) WHERE (100 << step) >= best.distance_m) AS radius_m
FROM found
