WITH names AS (
    SELECT unnest(['lat', 'lon', 'result_lat', 'result_lon', 'estado_api']) AS column_name,
           unnest(range(1, 6)) AS place
),
sides AS (
    SELECT 'stored' AS side, [lat, lon, result_lat, result_lon, estado_api] AS cells FROM stored_postcodes
    UNION ALL
    SELECT 'new', [lat, lon, result_lat, result_lon, estado_api] FROM enriched_rows
),
finite AS (SELECT column_name, side, cells[place] + 0 AS x FROM sides, names WHERE isfinite(x)),
shares AS (
    SELECT column_name,
           count(*) FILTER (side = 'stored') OVER so_far
               / nullif(count(*) FILTER (side = 'stored') OVER whole, 0) AS of_stored,
           count(*) FILTER (side = 'new') OVER so_far
               / nullif(count(*) FILTER (side = 'new') OVER whole, 0) AS of_new
    FROM finite
    WINDOW whole AS (PARTITION BY column_name), so_far AS (PARTITION BY column_name ORDER BY x)
),
gaps AS (SELECT column_name, max(abs(of_stored - of_new)) AS drift FROM shares GROUP BY column_name)
SELECT column_name, side, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS stddev,
       min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
       quantile_cont(x, 0.75) AS q3, max(x) AS max_value, any_value(drift) AS drift
FROM names CROSS JOIN (VALUES ('stored'), ('new')) AS t(side)
LEFT JOIN finite USING (column_name, side) LEFT JOIN gaps USING (column_name)
GROUP BY column_name, side
