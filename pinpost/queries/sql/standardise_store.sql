WITH tidied AS (
    SELECT *, list_transform(
        list_transform(
            [translate(postcode, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
             admin_district, region],
            lambda name: trim(regexp_replace(nfc_normalize(name), '[ \t\r\n]+', ' ', 'g'), ' ')),
        lambda name: if(lower(name) IN ('', 'na', 'n/a', 'nan', 'null', 'none'), NULL, name)) AS names
    FROM stored_postcodes
)
SELECT id, lat, lon, names[1] AS postcode, names[2] AS admin_district, names[3] AS region,
       if(isnan(result_lat), NULL, result_lat) AS result_lat,
       if(isnan(result_lon), NULL, result_lon) AS result_lon,
       estado_api, descripcion_estado, created_at,
       names IS DISTINCT FROM [tidied.postcode, tidied.admin_district, tidied.region]
           OR coalesce(isnan(tidied.result_lat) OR isnan(tidied.result_lon), false) AS changed
FROM tidied
