WITH {{chunk_rows}}
SELECT * REPLACE (
    try_cast(if(regexp_full_match(estado_api, '[+-]?[0-9]+'), estado_api, NULL) AS BIGINT) AS estado_api)
FROM chunk_rows
