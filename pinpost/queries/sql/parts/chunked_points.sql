{{points}},
chunked AS (
    SELECT *,
           row_number() OVER (ORDER BY row_id) - 1 AS point_no,
           greatest(1, count(*) OVER () // 500) AS chunk_size,
           point_no // chunk_size AS chunk_id,
           point_no % chunk_size // 100 AS batch_no
    FROM points
)
