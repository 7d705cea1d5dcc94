WITH managers AS (
    SELECT client_id, date_trunc('month', closed_day)::DATE AS month, manager_id,
           count(*) FILTER (status_id = 142) AS won_cnt,
           count(*) FILTER (status_id = 143) AS lost_cnt,
           sum(if(status_id = 142, budget, 0))::DECIMAL(28, 2) AS won_sum
    FROM latest
    WHERE status_id IN (142, 143) AND closed_at IS NOT NULL
    GROUP BY ALL
)
SELECT *, won_cnt / (won_cnt + lost_cnt) AS win_rate,
       won_sum::DOUBLE / nullif(sum(won_sum) OVER (PARTITION BY client_id, month), 0)
           AS revenue_share,
       rank() OVER (PARTITION BY client_id, month ORDER BY won_sum DESC)::INT AS rank
FROM managers
