requests AS (
    SELECT *, {{reply_details}}, if(status = 200, json_extract(doc, '$.result[*]'), NULL) AS answers
    FROM (SELECT DISTINCT ON (reply_id) * FROM bulk_replies)
),
asked AS (
    SELECT reply_id, fetched_at, failure, failed, bad, status, doc IS NULL AS unreadable,
           coalesce(len(answers), 0) AS answer_count,
           unnest(range(len(geolocations)))::INT AS point_no,
           unnest(geolocations).latitude AS lat, unnest(geolocations).longitude AS lon,
           unnest(answers[:len(geolocations)]) AS answer
    FROM requests
),
outcomes AS (
    SELECT *,
           CASE WHEN failure = 'timeout' THEN 'timeout'
                WHEN failed OR unreadable THEN 'error de conexion'
                WHEN point_no >= answer_count THEN 'error inesperado'
                WHEN coalesce((answer -> 'result')::VARCHAR, 'null') IN ('null', '[]', '{}', '""') THEN 'OK'
                ELSE 'ok' END AS descripcion_estado,
           {{status_code}} AS estado_api,
           if(descripcion_estado = 'ok', answer -> '$.result[0]', NULL) AS candidate,
           {{candidate_columns}}
    FROM asked
)
