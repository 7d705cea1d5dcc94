WITH stays AS (
    SELECT *, (epoch_us(lead(version) OVER (PARTITION BY client_id, lead_id ORDER BY version))
               - epoch_us(version)) / 1e6 AS seconds
    FROM stage_entries
)
SELECT client_id, pipeline_id, status_id,
       count(seconds) AS finished_cnt, count(*) - count(seconds) AS ongoing_cnt,
       avg(seconds) AS avg_seconds, median(seconds) AS median_seconds, max(seconds) AS max_seconds
FROM stays
WHERE status_id NOT IN (142, 143)
GROUP BY ALL
