-- One row per version of each lead.
SELECT * FROM dated_facts
QUALIFY row_number() OVER (PARTITION BY client_id, lead_id, version ORDER BY load_seq DESC) = 1
