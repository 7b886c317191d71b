WITH {{float_pairs}},
compared AS (
    SELECT column_a, column_b,
           (rank() OVER by_a + count(*) OVER by_a) / 2 AS a, (rank() OVER by_b + count(*) OVER by_b) / 2 AS b
    FROM pairs
    WINDOW by_a AS (PARTITION BY column_a, column_b ORDER BY pairs.a),
           by_b AS (PARTITION BY column_a, column_b ORDER BY pairs.b)
)
{{correlations}}
