WITH {{log_entries}}
SELECT error_kind, count(*) AS entry_count, count(DISTINCT (lat + 0, lon + 0)) AS point_count,
       min(logged_at) AS first_at, max(logged_at) AS last_at
FROM entries GROUP BY error_kind
