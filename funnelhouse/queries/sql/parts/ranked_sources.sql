-- New leads per funnel, day and source.
SELECT client_id, pipeline_id, created_day AS day, source, count(*) AS cnt,
       row_number() OVER (PARTITION BY client_id, pipeline_id, created_day
                          ORDER BY count(*) DESC, source)::INT AS rank
FROM latest
WHERE pipeline_id IS NOT NULL AND created_at IS NOT NULL AND source <> ''
GROUP BY client_id, pipeline_id, created_day, source
