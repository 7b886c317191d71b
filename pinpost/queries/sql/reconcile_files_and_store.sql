WITH {{chunk_rows}},
in_files AS (
    SELECT lat + 0 AS lat, lon + 0 AS lon, postcode, count(*) AS n
    FROM chunk_rows WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1, 2, 3
),
in_store AS (
    SELECT lat + 0 AS lat, lon + 0 AS lon, nullif(postcode, '') AS postcode, count(*) AS n
    FROM stored_postcodes GROUP BY 1, 2, 3
)
SELECT coalesce(f.lat, s.lat) AS lat, coalesce(f.lon, s.lon) AS lon,
       coalesce(f.postcode, s.postcode) AS postcode,
       coalesce(f.n, 0) AS file_rows, coalesce(s.n, 0) AS stored_rows
FROM in_files f FULL JOIN in_store s
  ON f.lat = s.lat AND f.lon = s.lon AND f.postcode IS NOT DISTINCT FROM s.postcode
WHERE f.n IS DISTINCT FROM s.n
