WITH days AS (
    SELECT DISTINCT client_id, version_day AS day FROM history
), states AS (
    SELECT h.client_id, h.pipeline_id, h.status_id, h.budget, d.day
    FROM days d JOIN history h ON h.client_id = d.client_id AND h.version_day <= d.day
    QUALIFY row_number() OVER (PARTITION BY h.client_id, h.lead_id, d.day ORDER BY version DESC) = 1
), backlog AS (
    SELECT client_id, pipeline_id, day, count(s.status_id) AS open_cnt,
           coalesce(sum(s.budget), 0)::DECIMAL(28, 2) AS open_sum
    FROM (SELECT DISTINCT client_id, pipeline_id FROM history WHERE pipeline_id IS NOT NULL)
    JOIN days USING (client_id)
    LEFT JOIN (SELECT * FROM states WHERE status_id NOT IN (142, 143)) s
        USING (client_id, pipeline_id, day)
    GROUP BY ALL
)
SELECT * FROM backlog
WINDOW funnel AS (PARTITION BY client_id, pipeline_id ORDER BY day)
QUALIFY open_cnt <> lag(open_cnt, 1, 0) OVER funnel OR open_sum <> lag(open_sum, 1, 0) OVER funnel
