WITH {{chunked_points}},
{{nearest}}
SELECT sink, chunk_id, lat, lon, postcode
FROM chunked JOIN nearest USING (lat, lon), (VALUES ('csv'), ('db')) AS sinks(sink)
WHERE NOT EXISTS (FROM chunk_commits c WHERE c.chunk_id = chunked.chunk_id AND c.sink = sinks.sink)
