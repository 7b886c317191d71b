raw_values AS (
    SELECT 'lat' AS column_name, lat AS v FROM coords_raw UNION ALL SELECT 'lon', lon FROM coords_raw
)
