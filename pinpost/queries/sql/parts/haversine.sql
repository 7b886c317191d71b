2 * 6371008.8::DOUBLE * asin(sqrt(least(1,
    pow(sin(radians(result_lat - lat) / 2), 2)
    + cos(radians(lat)) * cos(radians(result_lat)) * pow(sin(radians(result_lon - lon) / 2), 2))))
