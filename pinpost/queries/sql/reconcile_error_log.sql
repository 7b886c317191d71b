WITH {{log_entries}}
SELECT lat + 0 AS lat, lon + 0 AS lon, 'unlogged' AS problem, count(*) AS row_count
FROM stored_postcodes ANTI JOIN entries USING (lat, lon) WHERE postcode IS NULL GROUP BY 1, 2
UNION ALL
SELECT lat + 0, lon + 0, 'unstored', count(*)
FROM entries ANTI JOIN stored_postcodes USING (lat, lon) GROUP BY 1, 2
