WITH {{new_result_gaps}}
SELECT column_name, count(row_id) AS row_count, count(*) FILTER (is_missing) AS null_count,
       round_even(10000 * null_count / nullif(row_count, 0), 0) / 100 AS percent
FROM (DESCRIBE enriched_rows) LEFT JOIN gaps USING (column_name) GROUP BY column_name
