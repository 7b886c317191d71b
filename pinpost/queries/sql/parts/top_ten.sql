SELECT postcode, count(*) AS frecuencia FROM results WHERE postcode IS NOT NULL
GROUP BY postcode ORDER BY frecuencia DESC, postcode LIMIT 10
