SELECT DISTINCT client_id, id, updated_at FROM raw_leads WHERE id > 0
