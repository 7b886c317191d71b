WITH {{log_entries}}
SELECT to_timestamp(floor(seconds / 3600) * 3600) AS hour_start, error_kind, count(*) AS entry_count
FROM entries GROUP BY ALL
