SELECT if(isnan(lat), NULL, lat + 0) AS lat, if(isnan(lon), NULL, lon + 0) AS lon, count(*) AS copies,
       min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM coords_raw GROUP BY 1, 2 HAVING copies > 1
