WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY client_id, lead_id ORDER BY version)
              - row_number() OVER (PARTITION BY client_id, lead_id, pipeline_id, status_id,
                                                manager_id, price ORDER BY version) AS island
    FROM history
)
SELECT client_id, lead_id, min(version) AS valid_from,
       lead(min(version)) OVER (PARTITION BY client_id, lead_id ORDER BY min(version)) AS valid_to,
       pipeline_id, status_id, manager_id, price, count(*) AS version_cnt
FROM numbered
GROUP BY client_id, lead_id, pipeline_id, status_id, manager_id, price, island
