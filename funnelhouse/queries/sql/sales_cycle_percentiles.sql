SELECT client_id, pipeline_id, status_id, count(*) AS lead_cnt, avg(hours) AS avg_hours,
       quantile_cont(hours, 0.5) AS p50_hours, quantile_cont(hours, 0.9) AS p90_hours
FROM (SELECT *, (epoch_us(closed_at) - epoch_us(created_at)) / 3.6e9 AS hours FROM latest)
WHERE status_id IN (142, 143) AND hours >= 0
GROUP BY ALL
