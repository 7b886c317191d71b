-- For the distinct positions in `points`. 100 m is less than 0.001 degrees of latitude.
{{sites}},
candidates AS (
    SELECT lat, lon, sites.*, {{haversine}} AS distance_m,
           row_number() OVER (PARTITION BY lat, lon ORDER BY distance_m, postcode) AS candidate_no
    FROM points JOIN sites ON result_lat BETWEEN lat - 0.001 AND lat + 0.001
    WHERE distance_m <= 100
),
nearest AS (
    SELECT *, 200::BIGINT AS estado_api, if(postcode IS NULL, 'OK', 'ok') AS descripcion_estado
    FROM points LEFT JOIN (FROM candidates WHERE candidate_no = 1) USING (lat, lon)
)
