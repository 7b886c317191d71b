SELECT column_a, column_b, count(a) AS pair_count,
       if(min(a) < max(a) AND min(b) < max(b), corr(a, b), NULL) AS correlation
FROM pair_names LEFT JOIN compared USING (column_a, column_b) GROUP BY column_a, column_b
