SELECT table_name, client_id, count(*) AS rows_before,
       count(*) FILTER (is_enabled IS FALSE) AS rows_archived,
       count(*) FILTER (is_enabled IS NOT FALSE) AS rows_kept
FROM (
    SELECT 'lead_facts' AS table_name, client_id FROM lead_facts
    UNION ALL SELECT 'status_dim', client_id FROM status_dim
    UNION ALL SELECT 'loss_reason_dim', client_id FROM loss_reason_dim
    UNION ALL SELECT 'sync_state', client_id FROM sync_state
    UNION ALL SELECT 'sync_runs', client_id FROM sync_runs
    UNION ALL SELECT 'raw_leads', client_id FROM raw_leads
    UNION ALL SELECT 'lead_pages', client_id FROM lead_pages
    UNION ALL SELECT 'dictionary_pages', client_id FROM dictionary_pages
    UNION ALL SELECT 'staged_files', client_id FROM file_tenants
)
LEFT JOIN tenants ON tenants.id = client_id
GROUP BY table_name, client_id
