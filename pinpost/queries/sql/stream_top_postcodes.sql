WITH results AS (FROM stored_postcodes)
{{top_ten}}
