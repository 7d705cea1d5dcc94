-- Current leads with their tenant's zone.
SELECT l.*, coalesce(r.zone, 'Asia/Yekaterinburg') AS zone
FROM latest l LEFT JOIN registry r USING (client_id)
