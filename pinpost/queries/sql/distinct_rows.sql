SELECT min(id) AS id, if(isnan(lat), NULL, lat + 0) AS lat, if(isnan(lon), NULL, lon + 0) AS lon,
       postcode, admin_district, region,
       if(isnan(result_lat), NULL, result_lat + 0) AS result_lat, if(isnan(result_lon), NULL, result_lon + 0) AS result_lon,
       estado_api, descripcion_estado, count(*) AS copies
FROM stored_postcodes GROUP BY 2, 3, 4, 5, 6, 7, 8, 9, 10
