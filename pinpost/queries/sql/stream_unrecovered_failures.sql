WITH {{replies}}
SELECT reply_id, run_id, lat, lon, fetched_at FROM replies b
WHERE bad AND NOT EXISTS (
    FROM replies g
    WHERE g.run_id = b.run_id AND g.lat = b.lat AND g.lon = b.lon
      AND g.failure IS NULL AND g.http_status = 200
      AND epoch_us(g.fetched_at) - epoch_us(b.fetched_at) BETWEEN 0 AND 60000000
)
