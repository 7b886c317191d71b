WITH columns(column_position, column_name, data_type) AS (
    VALUES (1, 'id', 'bigint'), (2, 'lat', 'double'), (3, 'lon', 'double'), (4, 'postcode', 'string'),
           (5, 'admin_district', 'string'), (6, 'region', 'string'), (7, 'result_lat', 'double'),
           (8, 'result_lon', 'double'), (9, 'estado_api', 'bigint'), (10, 'descripcion_estado', 'string'),
           (11, 'created_at', 'timestamp')
),
cells AS (
    SELECT columns.*, id,
           [id::VARCHAR, if(isnan(lat), NULL, lat + 0)::VARCHAR, if(isnan(lon), NULL, lon + 0)::VARCHAR, postcode,
            admin_district, region, if(isnan(result_lat), NULL, result_lat + 0)::VARCHAR,
            if(isnan(result_lon), NULL, result_lon + 0)::VARCHAR, estado_api::VARCHAR, descripcion_estado,
            epoch_us(created_at)::VARCHAR][column_position] AS text
    FROM columns LEFT JOIN stored_postcodes ON true
)
SELECT column_position, column_name, data_type, count(id) AS row_count, 11 AS column_count,
       count(text) AS non_null_count, count(id) - count(text) AS null_count,
       count(DISTINCT text) AS distinct_count,
       (min(length(text)) FILTER (data_type = 'string'))::INT AS min_length,
       (max(length(text)) FILTER (data_type = 'string'))::INT AS max_length
FROM cells GROUP BY column_position, column_name, data_type
