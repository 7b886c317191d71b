SELECT lat, lon, result_lat, result_lon FROM stored_postcodes
