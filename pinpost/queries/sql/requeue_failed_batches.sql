WITH {{bulk_outcomes}}
SELECT lat + 0 AS lat, lon + 0 AS lon, count(DISTINCT reply_id) AS request_count,
       max(fetched_at) AS last_asked_at
FROM outcomes WHERE NOT isnan(lat) AND NOT isnan(lon)
GROUP BY 1, 2 HAVING NOT bool_or(descripcion_estado IN ('ok', 'OK'))
