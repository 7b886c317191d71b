candidate ->> 'postcode' AS postcode,
candidate ->> 'admin_district' AS admin_district,
candidate ->> 'region' AS region,
try_cast(candidate ->> 'latitude' AS DOUBLE) AS result_lat,
try_cast(candidate ->> 'longitude' AS DOUBLE) AS result_lon
