SELECT client_id, lead_id, pipeline_id, closed_at, price, loss_reason_id, reason
FROM labelled_losses
