WITH {{raw_values}},
finite AS (FROM raw_values WHERE isfinite(v)),
ranges AS (
    SELECT column_name, min(v) AS low, max(v) AS high,
           if(low = high, 1, ceil(log2(count(*))) + 1)::INT AS k
    FROM finite GROUP BY column_name
),
bins AS (
    SELECT column_name, k, bin_no::INT AS bin_no, low + (bin_no - 1) * ((high - low) / k) AS bin_low,
           if(bin_no = k, high, low + bin_no * ((high - low) / k)) AS bin_high
    FROM ranges, generate_series(1, k) AS t(bin_no)
)
SELECT column_name, bin_no, bin_low, bin_high,
       count(*) FILTER (v >= bin_low AND (v < bin_high OR bin_no = k)) AS value_count
FROM bins JOIN finite USING (column_name) GROUP BY column_name, bin_no, bin_low, bin_high
