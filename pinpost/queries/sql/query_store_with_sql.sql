SELECT region, admin_district, count(*) AS row_count, count(DISTINCT postcode) AS postcode_count,
       max(created_at) AS last_created_at
FROM stored_postcodes WHERE postcode IS NOT NULL GROUP BY ALL
