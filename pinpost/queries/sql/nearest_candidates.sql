WITH {{points}},
{{nearest}}
SELECT lat, lon, candidate_no::INT AS candidate_no, postcode, distance_m
FROM candidates WHERE candidate_no <= 10
