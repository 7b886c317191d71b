WITH {{points}},
{{nearest}},
known AS (
    FROM stored_postcodes WHERE postcode IS NOT NULL QUALIFY id = max(id) OVER (PARTITION BY lat, lon + 0)
)
SELECT lat, lon, postcode, admin_district, region, 'store' AS origin FROM points JOIN known USING (lat, lon)
UNION ALL
SELECT lat, lon, postcode, admin_district, region, if(postcode IS NULL, 'none', 'gazetteer')
FROM nearest ANTI JOIN known USING (lat, lon)
