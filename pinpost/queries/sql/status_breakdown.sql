SELECT estado_api, descripcion_estado, count(*) AS row_count, count(*) - count(postcode) AS without_postcode,
       round_even(10000 * count(*) / (SELECT count(*) FROM stored_postcodes), 0) / 100 AS percent
FROM stored_postcodes GROUP BY estado_api, descripcion_estado
