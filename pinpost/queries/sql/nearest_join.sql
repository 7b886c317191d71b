WITH {{points}},
{{nearest}}
SELECT r.*, postcode, admin_district, region, result_lat, result_lon, distance_m
FROM coords_raw r LEFT JOIN nearest USING (lat, lon)
