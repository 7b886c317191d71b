{{validated_lines}},
points AS (SELECT DISTINCT lat, lon + 0 AS lon FROM checked WHERE verdict = 'ok' AND {{in_box}})
