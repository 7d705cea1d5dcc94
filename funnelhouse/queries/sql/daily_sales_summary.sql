SELECT client_id, pipeline_id, day, won_cnt, won_sum, lost_cnt
FROM figures
WHERE pipeline_id IS NOT NULL
