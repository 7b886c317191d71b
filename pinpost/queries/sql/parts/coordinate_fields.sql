split AS (SELECT *, {{csv_fields}} AS fields FROM coord_lines),
headers AS (SELECT file_name, fields AS names FROM split WHERE line_no = 1),
records AS (FROM split LEFT JOIN headers USING (file_name) WHERE line_no > 1 AND line <> '')
