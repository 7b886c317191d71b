FROM enriched_rows
WHERE postcode IS NOT NULL AND NOT (isnan(lat) OR isnan(lon) OR isnan(result_lat) OR isnan(result_lon))
