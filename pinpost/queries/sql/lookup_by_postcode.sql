FROM stored_postcodes WHERE postcode IN ('JQ1 1AA', 'JQ1 1AD', 'JQ9 9ZZ')
