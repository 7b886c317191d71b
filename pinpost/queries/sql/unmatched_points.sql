SELECT lat, lon, count(*) OVER point AS lookup_count, estado_api, descripcion_estado, created_at
FROM stored_postcodes
WINDOW point AS (PARTITION BY lat + 0, lon + 0)
QUALIFY count(postcode) OVER point = 0 AND id = max(id) OVER point
