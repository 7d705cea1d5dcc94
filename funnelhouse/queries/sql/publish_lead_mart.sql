SELECT client_id, lead_id,
       (SELECT client_name FROM tenants t WHERE t.id = l.client_id) AS client_name,
       (SELECT min(pipeline_name) FROM status_dim d
        WHERE d.client_id = l.client_id AND d.pipeline_id = l.pipeline_id) AS pipeline_name,
       (SELECT min(status_name) FROM status_dim d
        WHERE d.client_id = l.client_id AND d.pipeline_id = l.pipeline_id
          AND d.status_id = l.status_id) AS status_name,
       (SELECT min(loss_reason_name) FROM loss_reason_dim d
        WHERE d.client_id = l.client_id AND d.loss_reason_id = l.loss_reason_id)
           AS loss_reason_name,
       CASE WHEN status_id = 142 THEN 'won' WHEN status_id = 143 THEN 'lost'
            WHEN status_id IS NOT NULL THEN 'open' END AS outcome,
       created_day, closed_day, price, source
FROM latest l
