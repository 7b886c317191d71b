FROM enriched_rows
WHERE NOT isnan(lat) AND NOT isnan(lon)
QUALIFY 1 = row_number() OVER (
    PARTITION BY lat + 0, lon + 0 ORDER BY postcode IS NULL, fetched_at DESC NULLS LAST, row_id DESC)
