SELECT column_name, value, count(*) AS frecuencia,
       round_even(10000 * count(*) / (SELECT count(*) FROM stored_postcodes), 0) / 100 AS percent
FROM (UNPIVOT stored_postcodes ON postcode, admin_district, region INTO NAME column_name VALUE value)
GROUP BY column_name, value
