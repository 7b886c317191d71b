SELECT admin_district, count(*) AS row_count, count(*) FILTER (d > 100) AS over_100m, avg(d) AS mean_m,
       quantile_cont(d, 0.5) AS median_m, quantile_cont(d, 0.95) AS p95_m, max(d) AS max_m
FROM (
    SELECT admin_district, {{haversine}} AS d FROM stored_postcodes
    WHERE postcode IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
      AND abs(result_lat) <= 90 AND abs(result_lon) <= 180
      AND isfinite(lat + lon + result_lat + result_lon)
)
GROUP BY admin_district
