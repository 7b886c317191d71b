SELECT * REPLACE (if(isfinite(lat), lat, NULL) AS lat,
                  if(isfinite(lon), lon, NULL) AS lon,
                  if(isfinite(result_lat), result_lat, NULL) AS result_lat,
                  if(isfinite(result_lon), result_lon, NULL) AS result_lon)
FROM enriched_rows
