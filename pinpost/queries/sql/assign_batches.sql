WITH {{chunked_points}}
SELECT lat, lon, chunk_id, batch_no FROM chunked
