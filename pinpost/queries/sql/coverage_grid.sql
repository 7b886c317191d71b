SELECT floor(round(lat * 1e6) / 100000)::INT AS cell_y, floor(round(lon * 1e6) / 100000)::INT AS cell_x,
       count(*) AS row_count, count(DISTINCT postcode) AS postcode_count,
       count(*) - count(postcode) AS without_postcode,
       round_even(10000 * without_postcode / row_count, 0) / 100 AS percent_without
FROM stored_postcodes WHERE abs(lat) <= 90 AND abs(lon) <= 180 GROUP BY cell_y, cell_x
