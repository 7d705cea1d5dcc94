WITH known_then AS (
    SELECT f.*, d.day
    FROM (SELECT DISTINCT client_id, lead_id, closed_day AS day FROM dated_facts) d
    JOIN dated_facts f USING (client_id, lead_id)
    WHERE timezone('UTC', f.etl_loaded_at) <= d.day + INTERVAL 30 HOUR
    QUALIFY row_number() OVER (PARTITION BY f.client_id, f.lead_id, d.day
                               ORDER BY f.version DESC, f.load_seq DESC) = 1
), editions AS (
    SELECT client_id, day, status_id, budget, true AS early FROM known_then WHERE closed_day = day
    UNION ALL
    SELECT client_id, closed_day, status_id, budget, false FROM latest WHERE closed_at IS NOT NULL
)
SELECT client_id, day,
       count(*) FILTER (early AND status_id = 142) AS first_won_cnt,
       count(*) FILTER (NOT early AND status_id = 142) AS final_won_cnt,
       sum(if(early AND status_id = 142, budget, 0))::DECIMAL(28, 2) AS first_won_sum,
       sum(if(NOT early AND status_id = 142, budget, 0))::DECIMAL(28, 2) AS final_won_sum,
       count(*) FILTER (early AND status_id = 143) AS first_lost_cnt,
       count(*) FILTER (NOT early AND status_id = 143) AS final_lost_cnt
FROM editions
GROUP BY client_id, day
HAVING first_won_cnt <> final_won_cnt OR first_won_sum <> final_won_sum
    OR first_lost_cnt <> final_lost_cnt
