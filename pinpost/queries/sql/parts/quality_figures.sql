-- From `cells`: one row per column and row, with the value as shown and as a number if it is one.
counted AS (SELECT columna, shown, number, count(*) AS n FROM cells GROUP BY ALL),
figures AS (
    SELECT coalesce(sum(n), 0)::BIGINT AS total_registros,
           columna,
           coalesce(sum(n) FILTER (shown IS NULL), 0)::BIGINT AS cantidad_nulos,
           round_even(10000 * cantidad_nulos / nullif(total_registros, 0), 0) / 100 AS porcentaje_nulos,
           count(shown) AS valores_unicos,
           round_even(10000 * valores_unicos / nullif(total_registros, 0), 0) / 100 AS porcentaje_unicos,
           total_registros - count(n) AS duplicados,
           first(shown ORDER BY n DESC, number, shown) FILTER (shown IS NOT NULL) AS registro_mas_comun,
           first(shown ORDER BY n, number, shown) FILTER (shown IS NOT NULL) AS registro_menos_comun
    FROM reported LEFT JOIN counted USING (columna) GROUP BY columna
)
