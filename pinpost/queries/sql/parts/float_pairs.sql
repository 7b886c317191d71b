{{stored_floats}},
pair_names AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b
    FROM names a JOIN names b ON a.place < b.place
),
pairs AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b, a.v + 0 AS a, b.v + 0 AS b
    FROM floats a JOIN floats b USING (id) WHERE isfinite(a.v) AND isfinite(b.v)
)
