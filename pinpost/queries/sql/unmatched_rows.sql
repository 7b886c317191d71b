FROM stored_postcodes WHERE postcode IS NULL
