-- The repaired results table, with nulls for the ids and times that the repair gives out.
WITH {{numbered_chunk_rows}},
candidates AS (
    FROM stored_postcodes
    UNION ALL BY NAME
    SELECT * REPLACE (
        try_cast(if(regexp_full_match(estado_api, '[+-]?[0-9]+'), estado_api, NULL) AS BIGINT) AS estado_api)
    FROM numbered_chunk_rows
)
SELECT lat, lon, postcode, admin_district, region,
       if(isfinite(result_lat), result_lat, NULL) AS result_lat,
       if(isfinite(result_lon), result_lon, NULL) AS result_lon,
       estado_api, descripcion_estado,
       first(id) OVER by_id AS id, first(created_at) OVER by_id AS created_at
FROM candidates
WHERE isfinite(lat) AND isfinite(lon)
WINDOW by_id AS (PARTITION BY lat, lon ORDER BY candidates.id NULLS LAST)
QUALIFY row_number() OVER (
    PARTITION BY lat, lon
    ORDER BY postcode IS NULL, candidates.id DESC NULLS LAST, file_name DESC, line_no DESC
) = 1
