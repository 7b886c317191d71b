WITH {{points}}
SELECT p.lat, p.lon, row_id, count(id) AS failed_lookups
FROM points p LEFT JOIN stored_postcodes USING (lat, lon)
GROUP BY ALL HAVING count(*) FILTER (estado_api = 200) = 0
