WITH daily AS (
    SELECT client_id, created_day AS day, count(*) AS cnt
    FROM latest
    WHERE created_at IS NOT NULL
    GROUP BY ALL
), lookbacks AS (
    SELECT *, day - unnest(range(1, 29))::INT AS earlier_day
    FROM daily d
    WHERE day >= 28 + (SELECT min(day) FROM daily e WHERE e.client_id = d.client_id)
)
SELECT d.client_id, d.day, d.cnt, avg(coalesce(e.cnt, 0)) AS baseline_mean,
       stddev_pop(coalesce(e.cnt, 0)) AS baseline_sd,
       (d.cnt - baseline_mean) / nullif(baseline_sd, 0) AS z_score
FROM lookbacks d LEFT JOIN daily e ON e.client_id = d.client_id AND e.day = d.earlier_day
GROUP BY d.client_id, d.day, d.cnt
