FROM stored_postcodes
WHERE lat BETWEEN 52.0::DOUBLE AND 52.480317::DOUBLE AND lon BETWEEN -2.5::DOUBLE AND -1.2::DOUBLE
