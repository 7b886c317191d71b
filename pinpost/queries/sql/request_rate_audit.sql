WITH {{replies}},
loads AS (
    SELECT *, count(*) OVER (
        PARTITION BY run_id ORDER BY epoch_us(fetched_at) RANGE BETWEEN 999999 PRECEDING AND CURRENT ROW
    ) AS busy
    FROM replies
)
SELECT run_id, count(*) AS request_count, max(busy) AS peak_load, count(*) FILTER (busy > 15) AS over_quota,
       count(*) FILTER (http_status = 429) AS throttled,
       min(fetched_at) AS first_at, max(fetched_at) AS last_at
FROM loads GROUP BY run_id
