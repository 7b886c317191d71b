{{replies}},
outcomes AS (
    SELECT *,
           CASE WHEN failure = 'timeout' THEN 'timeout'
                WHEN failed OR doc IS NULL THEN 'error de conexion'
                WHEN status <> 200 THEN 'OK'
                WHEN status = 200 AND (json_type(doc, '$.result') = 'NULL'
                                       OR (doc -> 'result')::VARCHAR IN ('[]', '{}', '""')) THEN 'OK'
                WHEN status = 200 AND list_has_all(
                    json_keys(doc, '$.result[0]'),
                    ['postcode', 'admin_district', 'region', 'latitude', 'longitude']) THEN 'ok'
                ELSE 'error inesperado' END AS descripcion_estado,
           {{status_code}} AS estado_api,
           if(descripcion_estado = 'ok', doc -> '$.result[0]', NULL) AS candidate,
           {{candidate_columns}}
    FROM replies
)
