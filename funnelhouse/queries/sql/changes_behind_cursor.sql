WITH pending AS (
    SELECT client_id, id AS lead_id, to_timestamp(max(updated_at)) AS changed_at
    FROM raw_leads
    WHERE id > 0 AND updated_at BETWEEN -62135596800 AND epoch(TIMESTAMPTZ '2024-03-01 00:00:00+00')
    GROUP BY ALL
), stored AS (
    SELECT client_id, lead_id, max(version) AS stored_at FROM lead_facts GROUP BY ALL
)
SELECT client_id, count(*) AS lead_cnt, count(*) - count(stored_at) AS never_loaded_cnt,
       min(changed_at) AS oldest_change_at,
       ceil(max(epoch(watermark_updated_at) - epoch(changed_at)) / 60)::BIGINT
           AS overlap_needed_minutes
FROM pending JOIN bounds USING (client_id) LEFT JOIN stored USING (client_id, lead_id)
WHERE changed_at < since AND coalesce(stored_at < changed_at, true)
GROUP BY client_id
