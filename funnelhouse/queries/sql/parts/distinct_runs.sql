-- The sync runs that name a tenant and an entity, each once.
SELECT DISTINCT *
FROM (SELECT * REPLACE (trim(entity, (FROM white_space)) AS entity) FROM sync_runs)
WHERE client_id > 0 AND entity <> ''
