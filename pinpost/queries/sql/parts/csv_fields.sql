list_transform(
    regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1),
    lambda field: if(field[1] = '"', replace(regexp_replace(field[2:], '"$', ''), '""', '"'), field))
