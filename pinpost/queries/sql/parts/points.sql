points AS (
    SELECT lat, lon + 0 AS lon, min(row_id) AS row_id FROM coords_raw WHERE {{in_box}} GROUP BY ALL
)
