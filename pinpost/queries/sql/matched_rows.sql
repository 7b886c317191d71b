FROM stored_postcodes WHERE postcode IS NOT NULL
