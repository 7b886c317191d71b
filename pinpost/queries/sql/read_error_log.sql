WITH {{log_entries}}
SELECT file_name, line_no, lat, lon, error, logged_at FROM entries
