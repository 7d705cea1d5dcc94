-- Lost leads per funnel, day and reason.
SELECT client_id, pipeline_id, closed_day AS day, is_blank, reason,
       count(*) AS cnt, sum(budget)::DECIMAL(28, 2) AS sum_price,
       row_number() OVER (PARTITION BY client_id, pipeline_id, closed_day
                          ORDER BY count(*) DESC, sum(budget) DESC, reason, is_blank)::INT AS rank
FROM labelled_losses
WHERE pipeline_id IS NOT NULL AND closed_at IS NOT NULL
GROUP BY client_id, pipeline_id, closed_day, is_blank, reason
