-- The versions at which a lead enters a funnel status, with the status it came from.
SELECT client_id, lead_id, version, pipeline_id, status_id,
       lag(pipeline_id) OVER timeline AS from_pipeline_id,
       lag(status_id) OVER timeline AS from_status_id
FROM history
WHERE pipeline_id IS NOT NULL AND status_id IS NOT NULL
WINDOW timeline AS (PARTITION BY client_id, lead_id ORDER BY version)
QUALIFY from_pipeline_id IS DISTINCT FROM pipeline_id OR from_status_id IS DISTINCT FROM status_id
