SELECT row_id, try_cast(lat AS DECIMAL(9, 6)) AS latitude, try_cast(lon AS DECIMAL(9, 6)) AS longitude,
       postcode, admin_district, region, result_lat AS lat, result_lon AS lon,
       estado_api::VARCHAR AS estado_api, descripcion_estado,
       make_timestamp(epoch_us(fetched_at))::DATE AS fetched_on
FROM enriched_rows
