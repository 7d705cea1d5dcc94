-- The report's six figures per listed funnel and report day, and per tenant with a null funnel.
SELECT f.client_id, f.pipeline_id, d.day,
       count(*) FILTER (l.created_day = d.day AND l.source <> '') AS inbound_cnt,
       count(*) FILTER (l.closed_day = d.day AND l.status_id = 142) AS won_cnt,
       sum(if(l.closed_day = d.day AND l.status_id = 142, l.budget, 0))::DECIMAL(28, 2) AS won_sum,
       count(*) FILTER (l.closed_day = d.day AND l.status_id = 143) AS lost_cnt,
       sum(if(l.closed_day = d.day AND l.status_id = 143, l.budget, 0))::DECIMAL(28, 2) AS lost_sum,
       count(*) FILTER (l.closed_day = d.day AND l.status_id = 143 AND l.budget = 0)
           AS lost_budget_unknown_cnt
FROM report_funnels f
JOIN (
    SELECT client_id, DATE '2024-01-15' AS day FROM report_funnels
    UNION SELECT client_id, created_day FROM latest WHERE created_at IS NOT NULL
    UNION SELECT client_id, closed_day FROM latest WHERE closed_at IS NOT NULL
) d ON d.client_id = f.client_id
LEFT JOIN latest l ON l.client_id = f.client_id AND l.pipeline_id = f.pipeline_id
GROUP BY f.client_id, d.day, ROLLUP (f.pipeline_id)
