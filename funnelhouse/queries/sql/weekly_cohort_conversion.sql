WITH members AS (
    SELECT client_id, budget, date_trunc('week', created_day)::DATE AS cohort_week,
           if(status_id = 142 AND closed_at >= created_at,
              (date_trunc('week', closed_day)::DATE - cohort_week) // 7, NULL) AS won_after
    FROM latest
    WHERE created_at IS NOT NULL
), offsets AS (
    SELECT client_id, cohort_week, 0 AS week_offset FROM members
    UNION SELECT client_id, cohort_week, won_after::INT FROM members WHERE won_after IS NOT NULL
)
SELECT client_id, cohort_week, week_offset, count(*) AS cohort_size,
       count(*) FILTER (won_after = week_offset) AS won_cnt,
       sum(if(won_after = week_offset, budget, 0))::DECIMAL(28, 2) AS won_sum,
       count(*) FILTER (won_after <= week_offset) / count(*) AS cumulative_rate
FROM offsets JOIN members USING (client_id, cohort_week)
GROUP BY client_id, cohort_week, week_offset
