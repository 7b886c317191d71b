WITH RECURSIVE misses AS (
    SELECT DISTINCT lat + 0 AS lat, lon + 0 AS lon,
           floor(round(lat * 1e6) / 2000)::INT AS y, floor(round(lon * 1e6) / 3000)::INT AS x
    FROM stored_postcodes
    WHERE estado_api = 200 AND postcode IS NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
),
cells AS (SELECT DISTINCT y, x FROM misses),
reachable(y, x, to_y, to_x) AS (
    SELECT y, x, y, x FROM cells
    UNION
    SELECT r.y, r.x, c.y, c.x
    FROM reachable r, range(-1, 2) AS north(dy), range(-1, 2) AS east(dx), cells c
    WHERE c.y = to_y + dy AND c.x = to_x + dx
),
named AS (SELECT y, x, min([to_y, to_x]) AS smallest FROM reachable GROUP BY y, x)
SELECT smallest[1] AS cell_y, smallest[2] AS cell_x, count(DISTINCT (y, x)) AS cell_count,
       count(*) AS point_count, min(lat) AS lat_min, max(lat) AS lat_max,
       min(lon) AS lon_min, max(lon) AS lon_max
FROM misses JOIN named USING (y, x) GROUP BY smallest
