WITH stages AS (
    SELECT client_id, pipeline_id, status_id,
           row_number() OVER (PARTITION BY client_id, pipeline_id
                              ORDER BY min(sort), status_id)::INT AS step
    FROM status_dim
    WHERE status_id <> 143
    GROUP BY client_id, pipeline_id, status_id
), reached AS (
    SELECT s.*, (
        SELECT count(DISTINCT h.lead_id)
        FROM history h JOIN stages seen USING (client_id, pipeline_id, status_id)
        WHERE h.client_id = s.client_id AND h.pipeline_id = s.pipeline_id AND seen.step >= s.step
    ) AS reached_cnt
    FROM stages s
)
SELECT *, reached_cnt / nullif(lag(reached_cnt) OVER funnel, 0) AS step_rate
FROM reached
WINDOW funnel AS (PARTITION BY client_id, pipeline_id ORDER BY step)
