SELECT count(*) AS row_count, 3 AS column_count FROM coords_raw
