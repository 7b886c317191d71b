WITH {{chunked_points}}
SELECT row_id, lat, lon, point_no, chunk_id FROM chunked
