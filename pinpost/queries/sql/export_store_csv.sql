SELECT id, if(isnan(lat), NULL, lat) AS lat, if(isnan(lon), NULL, lon) AS lon, nullif(postcode, '') AS postcode,
       nullif(admin_district, '') AS admin_district, nullif(region, '') AS region,
       if(isnan(result_lat), NULL, result_lat) AS result_lat, if(isnan(result_lon), NULL, result_lon) AS result_lon, estado_api,
       nullif(descripcion_estado, '') AS descripcion_estado, created_at
FROM stored_postcodes
