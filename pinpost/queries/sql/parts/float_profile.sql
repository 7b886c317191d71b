-- From `floats`: one row per column and row. `names` lists the columns.
profile AS (
    SELECT column_name,
           count(present) AS row_count,
           count(present) FILTER (v IS NULL OR isnan(v)) AS null_count,
           count(present) FILTER (isinf(v)) AS infinite_count,
           count(DISTINCT v + 0) FILTER (NOT isnan(v)) AS distinct_count,
           avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min_value,
           quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
           max(x) AS max_value,
           CASE WHEN count(x) < 3 THEN NULL WHEN min(x) = max(x) THEN 0
                ELSE round(skewness(x - middle), 2) END AS skewness
    FROM names LEFT JOIN (
        SELECT *, true AS present, if(isfinite(v), v, NULL) AS x,
               avg(x) OVER (PARTITION BY column_name) AS middle
        FROM floats
    ) USING (column_name)
    GROUP BY column_name
)
