SELECT client_id, lead_id, basis, timezone(zone, event_at)::DATE AS day, event_at,
       pipeline_id, status_id, price
FROM (
    SELECT *, 'created' AS basis, created_at AS event_at FROM zoned_leads
    UNION ALL SELECT *, 'closed', closed_at FROM zoned_leads
)
WHERE day = timezone(zone, TIMESTAMPTZ '2024-01-16 06:00:00+00')::DATE - 1
