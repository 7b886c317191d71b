WITH {{replies}},
points AS (
    SELECT lat, lon, doc ->> '$.result[0].postcode' AS served
    FROM replies WHERE failure IS NULL AND http_status = 200 AND status = 200 AND {{in_box}}
    QUALIFY reply_id = max(reply_id) OVER (PARTITION BY lat, lon + 0)
),
{{nearest}}
SELECT CASE WHEN served IS NULL AND postcode IS NULL THEN 'neither'
            WHEN served IS NULL THEN 'local_only'
            WHEN postcode IS NULL THEN 'service_only'
            ELSE if(served = postcode, 'same', 'different') END AS verdict,
       count(*) AS point_count,
       round_even(10000 * count(*) / (SELECT count(*) FROM points), 0) / 100 AS percent
FROM nearest GROUP BY verdict
