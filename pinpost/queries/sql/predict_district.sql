WITH points AS (SELECT DISTINCT lat, lon + 0 AS lon FROM stored_postcodes WHERE {{in_box}}),
examples AS (
    SELECT postcode, admin_district, lat AS result_lat, lon AS result_lon
    FROM (SELECT *, result_lat AS lat, result_lon AS lon FROM gazetteer)
    WHERE admin_district IS NOT NULL AND {{in_box}}
)
SELECT lat, lon,
       min({'distance': {{haversine}}, 'postcode': postcode, 'district': admin_district}).district
           AS predicted_district
FROM points LEFT JOIN examples ON true GROUP BY lat, lon
