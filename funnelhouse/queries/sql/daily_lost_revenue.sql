SELECT client_id, pipeline_id, day, lost_sum, lost_budget_unknown_cnt
FROM figures
WHERE pipeline_id IS NOT NULL
