WITH {{single_outcomes}}
SELECT lat, lon,
       CASE descripcion_estado
           WHEN 'OK' THEN 'No se encontro ningun resultado'
           WHEN 'timeout' THEN 'Timeout...'
           WHEN 'error de conexion' THEN 'Error de conexion: ' || coalesce(
               detail, 'request failed (' || failure || ')',
               if(http_status >= 400, 'HTTP ' || http_status, 'the reply is not valid JSON'))
           ELSE 'Error inesperado: ' || coalesce(detail, 'the reply lacks the expected fields')
       END AS error,
       split_part(error, ':', 1) AS error_kind,
       epoch_us(fetched_at) / 1e6 AS timestamp
FROM outcomes WHERE descripcion_estado <> 'ok' AND http_status IS DISTINCT FROM 429
