WITH due AS (
    FROM stored_postcodes s
    WHERE {{in_box}} AND NOT EXISTS (FROM gazetteer g WHERE g.postcode = s.postcode)
),
points AS (SELECT DISTINCT lat, lon + 0 AS lon FROM due),
{{nearest}},
repaired AS (
    SELECT id, lat, lon, {{result_columns}}, created_at
    FROM (SELECT id, lat, lon, created_at FROM due) JOIN nearest USING (lat, lon)
    WHERE postcode IS NOT NULL
)
SELECT *, true AS updated FROM repaired
UNION ALL
SELECT *, false FROM stored_postcodes ANTI JOIN repaired USING (id)
