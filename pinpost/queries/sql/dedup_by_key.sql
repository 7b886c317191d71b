FROM enriched_rows
QUALIFY row_id = min(row_id) OVER (PARTITION BY if(isnan(lat), NULL, lat + 0), if(isnan(lon), NULL, lon + 0))
