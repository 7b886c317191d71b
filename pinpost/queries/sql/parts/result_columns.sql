postcode, admin_district, region, result_lat, result_lon, estado_api, descripcion_estado
