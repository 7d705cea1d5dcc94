SELECT client_id, from_pipeline_id, from_status_id,
       pipeline_id AS to_pipeline_id, status_id AS to_status_id,
       count(*) AS move_cnt, count(DISTINCT lead_id) AS lead_cnt,
       count(*) / sum(count(*)) OVER (PARTITION BY client_id, from_pipeline_id, from_status_id)
           AS share
FROM stage_entries
WHERE from_status_id IS NOT NULL
GROUP BY client_id, from_pipeline_id, from_status_id, pipeline_id, status_id
