SELECT g.admin_district, count(DISTINCT g.postcode) AS postcode_count,
       count(DISTINCT s.postcode) AS postcodes_hit, count(id) AS stored_rows,
       round_even(10000 * postcodes_hit / postcode_count, 0) / 100 AS percent_hit
FROM gazetteer g LEFT JOIN stored_postcodes s ON g.postcode = s.postcode GROUP BY g.admin_district
