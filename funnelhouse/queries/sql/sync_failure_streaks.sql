WITH numbered AS (
    SELECT *, count(*) FILTER (outcome <> 'failed') OVER timeline AS successes,
           lead(run_at) OVER timeline AS next_run_at
    FROM distinct_runs
    WINDOW timeline AS (PARTITION BY client_id, entity ORDER BY run_at, run_id)
)
SELECT client_id, entity, first(run_id ORDER BY run_at, run_id) AS first_run_id,
       min(run_at) AS started_at, max(run_at) AS last_failed_at, count(*) AS failed_cnt,
       last(next_run_at ORDER BY run_at, run_id) AS recovered_at
FROM numbered
WHERE outcome = 'failed'
GROUP BY client_id, entity, successes
