SELECT lat, lon, {{result_columns}}, updated_at
FROM (
    SELECT lat, lon, {{result_columns}}, created_at AS updated_at, 0 AS is_new, id FROM stored_postcodes
    UNION ALL
    SELECT lat, lon, {{result_columns}}, fetched_at, 1, row_id FROM enriched_rows
)
WHERE NOT isnan(lat) AND NOT isnan(lon)
QUALIFY 1 = row_number() OVER (
    PARTITION BY lat + 0, lon + 0
    ORDER BY postcode IS NULL, updated_at DESC NULLS LAST, is_new DESC, id DESC)
