WITH {{harvested}},
listings AS (
    SELECT * REPLACE (if(isnan(result_lat), NULL, result_lat) AS result_lat,
                      if(isnan(result_lon), NULL, result_lon) AS result_lon)
    FROM (SELECT *, true AS is_local FROM gazetteer UNION ALL BY NAME FROM harvested)
)
SELECT s.postcode,
       CASE WHEN g.postcode IS NULL THEN 'unlisted'
            WHEN s.result_lat IS DISTINCT FROM g.result_lat
              OR s.result_lon IS DISTINCT FROM g.result_lon THEN 'moved'
            WHEN s.admin_district IS DISTINCT FROM g.admin_district
              OR s.region IS DISTINCT FROM g.region THEN 'reassigned' END AS difference,
       s.result_lat, s.result_lon, s.admin_district, s.region
FROM listings s LEFT JOIN listings g ON g.postcode = s.postcode AND g.is_local
WHERE s.is_local IS NULL AND difference IS NOT NULL
