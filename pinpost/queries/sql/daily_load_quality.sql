SELECT make_timestamp(epoch_us(created_at))::DATE AS load_day, count(*) AS row_count,
       count(*) - count(postcode) AS without_postcode,
       count(*) FILTER (estado_api IS DISTINCT FROM 200) AS failed_count,
       round_even(10000 * without_postcode / row_count, 0) / 100 AS percent_without,
       if(load_day IS NULL, NULL, sum(count(*)) OVER (ORDER BY load_day NULLS LAST))::BIGINT AS running_rows
FROM stored_postcodes GROUP BY load_day
