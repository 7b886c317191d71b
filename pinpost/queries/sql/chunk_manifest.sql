WITH {{chunked_points}}
SELECT chunk_id, count(*) AS point_count, min(row_id) AS first_row_id, max(row_id) AS last_row_id,
       count(DISTINCT batch_no) AS request_count
FROM chunked GROUP BY chunk_id
