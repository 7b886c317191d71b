WITH {{chunk_rows}},
reported AS (
    SELECT unnest(['postcode', 'admin_district', 'region', 'latitude', 'longitude', 'estado_api',
                   'descripcion_estado']) AS columna, unnest(range(1, 8)) AS place
),
cells AS (
    SELECT columna,
           [postcode, admin_district, region, printf('%.6f', result_lat + 0),
            printf('%.6f', result_lon + 0), estado_api, descripcion_estado][place] AS shown,
           [NULL, NULL, NULL, result_lat + 0, result_lon + 0, NULL, NULL][place] AS number
    FROM chunk_rows, reported
),
{{quality_figures}}
FROM figures
