WITH {{replies}}
SELECT to_timestamp((floor(epoch_us(fetched_at) / 60e6) - back) * 60) AS window_start,
       count(*) AS request_count, count(*) FILTER (failure = 'timeout') AS timeouts,
       count(*) FILTER (http_status = 429) AS throttled, count(*) FILTER (failed) AS failed_count,
       round_even(10000 * failed_count / request_count, 0) / 100 AS percent_failed
FROM replies, range(5) AS t(back) GROUP BY window_start
