WITH reported AS (
    SELECT unnest(['postcode', 'admin_district', 'region', 'result_lat', 'result_lon', 'estado_api',
                   'descripcion_estado']) AS columna, unnest(range(1, 8)) AS place
),
cells AS (
    SELECT columna,
           [NULL, NULL, NULL, result_lat + 0, result_lon + 0, estado_api, NULL][place] AS stored,
           if(isnan(stored), NULL, stored) AS number,
           [postcode, admin_district, region, printf('%.6f', number), printf('%.6f', number),
            estado_api::VARCHAR, descripcion_estado][place] AS shown
    FROM stored_postcodes, reported
),
{{quality_figures}}
FROM figures
