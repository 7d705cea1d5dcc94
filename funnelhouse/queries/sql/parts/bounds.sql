-- Where each loadable tenant's next lead sync starts.
SELECT r.client_id,
       CASE WHEN s.watermark_updated_at IS NULL THEN 'full' ELSE 'incremental' END AS mode,
       s.watermark_updated_at,
       s.watermark_updated_at - INTERVAL 10 MINUTE AS since
FROM registry r
LEFT JOIN sync_state s ON s.client_id = r.client_id AND s.entity = 'leads'
WHERE r.loadable
