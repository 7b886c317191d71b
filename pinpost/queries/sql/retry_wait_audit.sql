WITH {{replies}}
SELECT reply_id, coalesce(retry_after, 1) AS required_s, lead(reply_id) OVER point AS retry_id,
       epoch_us(lead(fetched_at) OVER point) - epoch_us(fetched_at) AS waited_us,
       waited_us < required_s::BIGINT * 1000000 AS too_early
FROM replies
WINDOW point AS (PARTITION BY run_id, lat + 0, lon + 0 ORDER BY reply_id)
QUALIFY http_status = 429
