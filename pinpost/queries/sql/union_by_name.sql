SELECT id, row_id, lat, lon, {{result_columns}}, created_at, fetched_at
FROM (FROM stored_postcodes UNION ALL BY NAME FROM enriched_rows)
