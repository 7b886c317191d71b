{{replies}},
listed AS (
    SELECT reply_id, generate_subscripts(json_extract(doc, '$.result[*]'), 1) AS place,
           unnest(json_extract(doc, '$.result[*]')) AS candidate
    FROM replies WHERE failure IS NULL AND http_status = 200 AND status = 200
),
seen AS (SELECT reply_id, place, {{candidate_columns}} FROM listed),
harvested AS (
    SELECT * EXCLUDE (reply_id, place), count(*) OVER (PARTITION BY postcode) AS sightings
    FROM seen WHERE postcode IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY postcode ORDER BY reply_id DESC, place) = 1
)
