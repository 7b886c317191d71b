WITH {{replies}},
marked AS (
    SELECT run_id, fetched_at,
           epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER (PARTITION BY run_id ORDER BY fetched_at))
               > 500000 AS after_gap
    FROM replies WHERE bad
),
spells AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY run_id ORDER BY fetched_at) AS spell FROM marked
)
SELECT run_id, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS bad_count
FROM spells GROUP BY run_id, spell HAVING bad_count >= 10
