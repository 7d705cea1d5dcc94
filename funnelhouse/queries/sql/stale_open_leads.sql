SELECT client_id, lead_id, manager_id, pipeline_id, status_id, price,
       ((epoch_us(TIMESTAMPTZ '2024-01-16 06:00:00+00') - epoch_us(version)) // 86400000000)::INT
           AS idle_days,
       row_number() OVER (PARTITION BY client_id, manager_id
                          ORDER BY price DESC NULLS LAST, version, lead_id)::INT AS rank
FROM latest
WHERE is_deleted = 0 AND status_id NOT IN (142, 143) AND idle_days >= 14
QUALIFY rank <= 10
