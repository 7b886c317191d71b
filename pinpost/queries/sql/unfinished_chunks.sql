WITH {{chunked_points}}
SELECT chunk_id, sink FROM chunked, (VALUES ('csv'), ('db')) AS sinks(sink)
EXCEPT SELECT chunk_id, sink FROM chunk_commits
