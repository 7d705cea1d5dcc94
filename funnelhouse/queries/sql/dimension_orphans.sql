WITH findings AS (
    SELECT client_id, 'tenant' AS kind, NULL::BIGINT AS pipeline_id, client_id AS missing_id, version
    FROM latest ANTI JOIN tenants ON tenants.id = latest.client_id
    UNION ALL
    SELECT client_id, 'funnel', NULL, pipeline_id, version
    FROM latest ANTI JOIN status_dim USING (client_id, pipeline_id)
    UNION ALL
    SELECT client_id, 'status', pipeline_id, status_id, version
    FROM (SELECT * FROM latest SEMI JOIN status_dim USING (client_id, pipeline_id))
    ANTI JOIN status_dim USING (client_id, pipeline_id, status_id)
    UNION ALL
    SELECT client_id, 'loss_reason', NULL, nullif(loss_reason_id, 0), version
    FROM latest ANTI JOIN loss_reason_dim USING (client_id, loss_reason_id)
)
SELECT client_id, kind, pipeline_id, missing_id, count(*) AS lead_cnt, max(version) AS last_version
FROM findings
WHERE missing_id IS NOT NULL
GROUP BY ALL
