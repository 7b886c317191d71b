sites AS (
    SELECT * FROM gazetteer WHERE result_lat BETWEEN -90 AND 90 AND result_lon BETWEEN -180 AND 180
)
