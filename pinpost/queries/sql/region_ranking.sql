SELECT region, count(DISTINCT postcode) AS postcode_count, count(*) AS row_count,
       round_even(10000 * count(*) / (SELECT count(postcode) FROM stored_postcodes), 0) / 100 AS percent,
       (rank() OVER (ORDER BY count(DISTINCT postcode) DESC))::INT AS region_rank
FROM stored_postcodes WHERE postcode IS NOT NULL GROUP BY region
