WITH {{coordinate_fields}},
cells AS (
    SELECT file_name, generate_subscripts(fields, 1) AS column_position, trim(unnest(fields), ' ') AS text
    FROM records WHERE len(fields) = len(names)
),
columns AS (
    SELECT file_name, generate_subscripts(names, 1)::INT AS column_position, unnest(names) AS column_name
    FROM headers
)
SELECT file_name, column_position, column_name,
       CASE WHEN count(text) = 0 THEN NULL
            WHEN bool_and(regexp_full_match(text, '[+-]?[0-9]+') AND try_cast(text AS BIGINT) IS NOT NULL)
            THEN 'bigint'
            WHEN bool_and(regexp_full_match(text, {{decimal_number}})) THEN 'double'
            ELSE 'string' END AS data_type,
       count(text) AS value_count
FROM columns LEFT JOIN (FROM cells WHERE text NOT IN {{missing_spellings}}) USING (file_name, column_position)
GROUP BY file_name, column_position, column_name
