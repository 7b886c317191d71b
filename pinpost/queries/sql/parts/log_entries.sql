entries AS (
    SELECT file_name, line_no,
           (doc ->> 'lat')::DOUBLE AS lat, (doc ->> 'lon')::DOUBLE AS lon, doc ->> 'error' AS error,
           split_part(error, ':', 1) AS error_kind, (doc ->> 'timestamp')::DOUBLE AS seconds,
           make_timestamptz(round(seconds * 1e6)::BIGINT) AS logged_at
    FROM (SELECT *, if(json_valid(line), line, NULL)::JSON AS doc FROM error_lines)
    WHERE json_type(doc, '$.error') = 'VARCHAR'
      AND json_type(doc, '$.lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
      AND json_type(doc, '$.lon') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
      AND json_type(doc, '$.timestamp') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
)
