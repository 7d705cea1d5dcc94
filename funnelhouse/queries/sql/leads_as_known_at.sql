SELECT client_id, lead_id, version, pipeline_id, status_id, manager_id, price, closed_at, source,
       EXISTS (SELECT 1 FROM lead_facts other
               WHERE other.client_id = f.client_id AND other.lead_id = f.lead_id
                 AND other.version > f.version) AS superseded
FROM lead_facts f
WHERE etl_loaded_at <= TIMESTAMPTZ '2024-01-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY client_id, lead_id ORDER BY version DESC, load_seq DESC) = 1
