WITH {{log_entries}},
points AS (
    SELECT lat + 0.0 AS lat, lon + 0.0 AS lon FROM entries
    WHERE error <> 'No se encontro ningun resultado'
    EXCEPT SELECT lat, lon FROM stored_postcodes WHERE postcode IS NOT NULL OR estado_api = 200
),
{{single_outcomes}},
served AS (FROM outcomes),
{{settled}}
SELECT lat, lon, attempts,
       CASE WHEN descripcion_estado = 'ok' THEN 'matched'
            WHEN estado_api = 200 THEN 'missed'
            ELSE 'failed' END AS outcome,
       postcode, admin_district, region, result_lat, result_lon
FROM settled
