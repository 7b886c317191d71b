WITH complete AS (SELECT lat + 0 AS lat, lon + 0 AS lon FROM coords_raw WHERE NOT isnan(lat) AND NOT isnan(lon)),
stages(stage_no, stage, rows_left) AS (
    SELECT 1, 'read', count(*) FROM coords_raw
    UNION ALL SELECT 2, 'complete', count(*) FROM complete
    UNION ALL SELECT 3, 'distinct', count(DISTINCT (lat, lon)) FROM complete
    UNION ALL SELECT 4, 'in_box', count(DISTINCT (lat, lon)) FROM complete WHERE {{in_box}}
)
SELECT *, coalesce(lag(rows_left) OVER (ORDER BY stage_no) - rows_left, 0) AS rows_removed,
       round_even(10000 * rows_left / nullif(max(rows_left) OVER (), 0), 0) / 100 AS percent_left
FROM stages
