WITH daily AS (
    SELECT client_id, closed_day AS day, sum(price) AS revenue
    FROM latest
    WHERE status_id = 142 AND price > 0 AND closed_at IS NOT NULL
    GROUP BY ALL
)
SELECT d.client_id, d.day, d.revenue::DECIMAL(28, 2) AS won_sum,
       sum(if(d.day - e.day < 7, e.revenue, 0))::DECIMAL(28, 2) AS sum_7d,
       sum(if(d.day - e.day < 28, e.revenue, 0))::DECIMAL(28, 2) AS sum_28d,
       sum(if(d.day - e.day < dayofmonth(d.day), e.revenue, 0))::DECIMAL(28, 2) AS month_to_date,
       sum(if(d.day - e.day BETWEEN 7 AND 13, e.revenue, 0))::DECIMAL(28, 2) AS prev_7d,
       sum_7d::DOUBLE / nullif(prev_7d, 0) AS week_ratio
FROM daily d JOIN daily e ON e.client_id = d.client_id AND e.day <= d.day
GROUP BY d.client_id, d.day, d.revenue
