SELECT client_id, count(*) AS lead_cnt,
       count(*) FILTER (source IS NULL OR source = '') AS no_source_cnt,
       count(*) FILTER (pipeline_id IS NULL OR status_id IS NULL) AS no_funnel_cnt,
       count(*) FILTER (created_at IS NULL) AS no_created_cnt,
       count(*) FILTER (status_id IN (142, 143) AND closed_at IS NULL) AS undated_close_cnt,
       count(*) FILTER (closed_at < created_at) AS closed_early_cnt,
       count(*) FILTER (status_id = 142 AND budget = 0) AS unpriced_won_cnt,
       count(*) FILTER (status_id = 143 AND coalesce(loss_reason_id, 0) = 0) AS no_reason_cnt,
       count(*) FILTER (is_deleted = 1) AS deleted_cnt
FROM latest
GROUP BY client_id
