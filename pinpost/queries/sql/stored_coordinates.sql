SELECT DISTINCT lat, lon + 0 AS lon FROM stored_postcodes WHERE {{in_box}}
