-- The sync state after all runs.
SELECT client_id, entity,
       coalesce(r.cursor_at, s.watermark_updated_at) AS watermark_updated_at,
       coalesce(r.success_at, s.last_success_at) AS last_success_at,
       CASE WHEN r.last_outcome IS NULL THEN s.last_error
            WHEN r.last_outcome <> 'failed' THEN NULL
            WHEN length(r.message) > 10000 THEN left(r.message, 9997) || '...'
            ELSE r.message END AS last_error
FROM sync_state s
FULL JOIN (
    SELECT client_id, entity,
           last(batch_max ORDER BY run_at, run_id) FILTER (outcome = 'loaded') AS cursor_at,
           max(run_at) FILTER (outcome <> 'failed') AS success_at,
           last(outcome ORDER BY run_at, run_id) AS last_outcome,
           trim(coalesce(last(error ORDER BY run_at, run_id), ''), (FROM white_space)) AS message
    FROM distinct_runs
    WHERE outcome IN ('empty', 'failed') OR (outcome = 'loaded' AND batch_max IS NOT NULL)
    GROUP BY client_id, entity
) r USING (client_id, entity)
