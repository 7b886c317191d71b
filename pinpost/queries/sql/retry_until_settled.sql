WITH {{replies}},
taken AS (
    SELECT bad, (row_number() OVER point)::INT AS round_no, lead(reply_id) OVER point IS NULL AS is_last
    FROM replies
    WINDOW point AS (PARTITION BY lat + 0, lon + 0 ORDER BY reply_id)
    QUALIFY count(*) FILTER (NOT bad) OVER point = (NOT bad)::INT
)
SELECT round_no, count(*) AS asked, count(*) FILTER (NOT bad) AS settled,
       count(*) FILTER (bad AND is_last) AS given_up, count(*) FILTER (bad AND NOT is_last) AS still_open
FROM taken GROUP BY round_no
