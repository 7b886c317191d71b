{{coordinate_fields}},
texts AS (
    SELECT file_name, line_no, coalesce(len(fields) = len(names), false) AS fits,
           coalesce(trim(fields[list_position(names, 'lat')], ' '), '') AS y,
           coalesce(trim(fields[list_position(names, 'lon')], ' '), '') AS x
    FROM records
),
checked AS (
    SELECT file_name, line_no,
           CASE WHEN NOT fits
                  OR NOT (y IN {{missing_spellings}} OR regexp_full_match(y, {{decimal_number}}))
                  OR NOT (x IN {{missing_spellings}} OR regexp_full_match(x, {{decimal_number}}))
                THEN 'malformed'
                WHEN y IN {{missing_spellings}} OR x IN {{missing_spellings}} THEN 'missing'
                ELSE 'ok' END AS verdict,
           if(verdict = 'malformed' OR y IN {{missing_spellings}}, NULL, try_cast(y AS DOUBLE)) AS lat,
           if(verdict = 'malformed' OR x IN {{missing_spellings}}, NULL, try_cast(x AS DOUBLE)) AS lon
    FROM texts
)
