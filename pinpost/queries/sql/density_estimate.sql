WITH {{raw_values}},
finite AS (FROM raw_values WHERE isfinite(v)),
curves AS (
    SELECT column_name, min(v) AS low, max(v) AS high, stddev_samp(v) * pow(count(*), -0.2) AS h
    FROM finite GROUP BY column_name HAVING low < high
),
densities AS (
    SELECT column_name, point_no::INT AS point_no, low + point_no * (high - low) / 199 AS x,
           avg(exp(-pow((v - (low + point_no * (high - low) / 199)) / h, 2) / 2) / (h * sqrt(2 * pi())))
               AS density
    FROM curves JOIN finite USING (column_name), range(200) AS t(point_no) GROUP BY 1, 2, 3
)
SELECT * REPLACE (if(density < 1e-12, 0, density) AS density) FROM densities
