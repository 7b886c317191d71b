WITH {{new_result_gaps}}
SELECT missing_columns, count(*) AS row_count,
       round_even(10000 * count(*) / (SELECT count(*) FROM enriched_rows), 0) / 100 AS percent
FROM (
    SELECT coalesce(string_agg(column_name, ',' ORDER BY place) FILTER (is_missing), '') AS missing_columns
    FROM gaps GROUP BY row_id
)
GROUP BY missing_columns
