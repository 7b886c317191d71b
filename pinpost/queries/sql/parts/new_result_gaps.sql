gaps AS (
    SELECT row_id, unnest(range(1, 12)) AS place,
           unnest(['row_id', 'lat', 'lon', 'postcode', 'admin_district', 'region', 'result_lat',
                   'result_lon', 'estado_api', 'descripcion_estado', 'fetched_at']) AS column_name,
           unnest([false, coalesce(isnan(lat), true), coalesce(isnan(lon), true), postcode IS NULL,
                   admin_district IS NULL, region IS NULL, coalesce(isnan(result_lat), true),
                   coalesce(isnan(result_lon), true), estado_api IS NULL, descripcion_estado IS NULL,
                   fetched_at IS NULL]) AS is_missing
    FROM enriched_rows
)
