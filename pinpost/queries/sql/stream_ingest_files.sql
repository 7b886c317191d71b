WITH {{validated_lines}}
SELECT file_name, count(verdict) AS line_count,
       count(*) FILTER (verdict = 'ok') AS accepted,
       count(*) FILTER (verdict <> 'ok') AS rejected,
       count(*) FILTER (verdict = 'ok' AND {{in_box}}) AS in_box
FROM (SELECT DISTINCT file_name FROM coord_lines) LEFT JOIN checked USING (file_name)
GROUP BY file_name
