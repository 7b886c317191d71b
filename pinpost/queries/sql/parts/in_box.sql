lat BETWEEN 49.9::DOUBLE AND 60.9::DOUBLE AND lon BETWEEN -8.6::DOUBLE AND 1.8::DOUBLE
