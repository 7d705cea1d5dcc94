-- Lost current leads with their reason.
SELECT l.*,
       coalesce(l.loss_reason_id, 0) = 0 AS is_blank,
       CASE WHEN coalesce(l.loss_reason_id, 0) = 0 THEN 'Причины отказов не заполнены'
            ELSE coalesce((SELECT min(d.loss_reason_name) FROM loss_reason_dim d
                           WHERE d.client_id = l.client_id AND d.loss_reason_id = l.loss_reason_id),
                          'Причина не найдена в справочнике') END AS reason
FROM latest l
WHERE l.status_id = 143
