SELECT admin_district,
       (row_number() OVER (PARTITION BY admin_district ORDER BY count(*) DESC, postcode))::INT AS place,
       postcode, count(*) AS frecuencia
FROM stored_postcodes WHERE postcode IS NOT NULL AND admin_district IS NOT NULL
GROUP BY admin_district, postcode QUALIFY place <= 3
