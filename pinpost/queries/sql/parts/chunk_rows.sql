{{numbered_chunk_rows}},
chunk_rows AS (SELECT * EXCLUDE (line_no) FROM numbered_chunk_rows)
