SELECT client_id, lead_id, lag(lead_id) OVER caller AS previous_lead_id,
       row_number() OVER caller AS enquiry_no,
       (epoch_us(created_at) - epoch_us(lag(created_at) OVER caller)) // 1000000 AS gap_seconds,
       CASE WHEN coalesce(lag(closed_at) OVER caller > created_at, true) THEN 'duplicate'
            WHEN lag(status_id) OVER caller = 142 THEN 'returning_buyer'
            ELSE 'retry' END AS kind
FROM latest
WHERE created_at IS NOT NULL AND phone <> ''
WINDOW caller AS (PARTITION BY client_id, phone ORDER BY created_at, lead_id)
QUALIFY enquiry_no > 1
