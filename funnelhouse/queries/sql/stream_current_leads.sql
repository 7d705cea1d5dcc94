SELECT client_id, lead_id, first_version, version, pipeline_id, status_id, manager_id,
       loss_reason_id, price, created_at, closed_at, is_deleted, source
FROM latest
JOIN (SELECT client_id, lead_id, min(version) AS first_version FROM lead_facts GROUP BY ALL)
    USING (client_id, lead_id)
