('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None')
