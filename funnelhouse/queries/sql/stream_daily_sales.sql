SELECT client_id, pipeline_id, closed_day AS day,
       count(*) FILTER (status_id = 142) AS won_cnt,
       sum(if(status_id = 142, budget, 0))::DECIMAL(28, 2) AS won_sum,
       count(*) FILTER (status_id = 143) AS lost_cnt,
       sum(if(status_id = 143, budget, 0))::DECIMAL(28, 2) AS lost_sum
FROM latest
WHERE status_id IN (142, 143) AND pipeline_id IS NOT NULL AND closed_at IS NOT NULL
GROUP BY ALL
