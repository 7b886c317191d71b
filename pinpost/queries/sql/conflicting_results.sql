SELECT lat + 0 AS lat, lon + 0 AS lon, count(DISTINCT postcode) AS postcode_count,
       count(*) AS row_count,
       arg_min(postcode, id) AS first_postcode, arg_max(postcode, id) AS last_postcode
FROM stored_postcodes WHERE postcode IS NOT NULL GROUP BY 1, 2 HAVING postcode_count > 1
