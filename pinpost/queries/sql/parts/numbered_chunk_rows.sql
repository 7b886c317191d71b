split AS (
    SELECT *, {{csv_fields}} AS fields
    FROM chunk_lines WHERE regexp_full_match(file_name, 'chunk_[0-9]+\.csv')
),
chunk_text AS (
    SELECT file_name, line_no,
           nullif(fields[list_position(names, 'lat')], '') AS lat,
           nullif(fields[list_position(names, 'lon')], '') AS lon,
           nullif(fields[list_position(names, 'postcode')], '') AS postcode,
           nullif(fields[list_position(names, 'admin_district')], '') AS admin_district,
           nullif(fields[list_position(names, 'region')], '') AS region,
           nullif(fields[list_position(names, 'latitude')], '') AS result_lat,
           nullif(fields[list_position(names, 'longitude')], '') AS result_lon,
           nullif(fields[list_position(names, 'estado_api')], '') AS estado_api,
           nullif(fields[list_position(names, 'descripcion_estado')], '') AS descripcion_estado
    FROM split JOIN (SELECT file_name, fields AS names FROM split WHERE line_no = 1) USING (file_name)
    WHERE line_no > 1 AND len(fields) = len(names)
),
numbered_chunk_rows AS (
    SELECT * REPLACE (
        try_cast(if(regexp_full_match(lat, {{decimal_number}}), lat, NULL) AS DOUBLE) AS lat,
        try_cast(if(regexp_full_match(lon, {{decimal_number}}), lon, NULL) AS DOUBLE) AS lon,
        try_cast(if(regexp_full_match(result_lat, {{decimal_number}}), result_lat, NULL) AS DOUBLE) AS result_lat,
        try_cast(if(regexp_full_match(result_lon, {{decimal_number}}), result_lon, NULL) AS DOUBLE) AS result_lon)
    FROM chunk_text
)
