WITH {{points}}
SELECT row_id, lat AS latitude, lon AS longitude FROM points
