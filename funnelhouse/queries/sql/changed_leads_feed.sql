SELECT record_id, client_id, id, updated_at,
       row_number() OVER (PARTITION BY client_id
                          ORDER BY updated_at NULLS LAST, id NULLS LAST, record_id) AS rank
FROM raw_leads JOIN bounds USING (client_id)
WHERE mode = 'full'
   OR updated_at BETWEEN epoch(since) AND epoch(TIMESTAMPTZ '2024-03-01 00:00:00+00')
