-- Follows the `served` replies of each of the `points`.
attempted AS (
    SELECT *, (row_number() OVER earlier)::INT AS attempts,
           count(*) FILTER (NOT bad) OVER earlier - (NOT bad)::INT AS finals_before
    FROM served WINDOW earlier AS (PARTITION BY lat, lon + 0 ORDER BY reply_id)
),
last_taken AS (
    FROM attempted WHERE attempts <= 3 AND finals_before = 0
    QUALIFY attempts = max(attempts) OVER (PARTITION BY lat, lon + 0)
),
settled AS (
    SELECT * REPLACE (coalesce(estado_api, -2) AS estado_api,
                      coalesce(descripcion_estado, 'error de conexion') AS descripcion_estado,
                      coalesce(attempts, 0) AS attempts)
    FROM points LEFT JOIN last_taken USING (lat, lon)
)
