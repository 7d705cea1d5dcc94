WITH passed AS (
    SELECT client_id, lead_id, updated_at, max(page_id) AS page_id
    FROM page_leads
    JOIN bounds USING (client_id)
    WHERE has_id AND updated_at >= -62135596800 AND updated_at < epoch(since)
      AND page_id NOT IN (SELECT page_id FROM page_leads WHERE is_foreign)
    GROUP BY ALL
), stored AS (
    SELECT client_id, lead_id, epoch(version) AS updated_at FROM lead_facts
), newest_known AS (
    SELECT client_id, lead_id, max(updated_at) AS newest_at
    FROM (FROM stored UNION ALL BY NAME FROM passed)
    GROUP BY ALL
)
SELECT client_id, lead_id, make_timestamp(updated_at * 1000000) AS version, page_id,
       updated_at = newest_at AS is_current
FROM passed
ANTI JOIN stored USING (client_id, lead_id, updated_at)
JOIN newest_known USING (client_id, lead_id)
