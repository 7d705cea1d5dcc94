WITH steps AS (
    SELECT *, if(status_id IN (142, 143), NULL,
                 lag(status_id) OVER (PARTITION BY client_id, lead_id ORDER BY version)) AS origin
    FROM history
    WHERE status_id IS NOT NULL
)
SELECT client_id, lead_id, count(*) FILTER (origin IN (142, 143)) AS reopen_cnt,
       min(version) FILTER (origin IN (142, 143)) AS first_reopened_at,
       last(status_id ORDER BY version) AS final_status_id,
       if(final_status_id = 142 AND bool_or(origin = 143), last(budget ORDER BY version), 0)
           ::DECIMAL(18, 2) AS recovered_price
FROM steps
GROUP BY client_id, lead_id
HAVING reopen_cnt > 0
