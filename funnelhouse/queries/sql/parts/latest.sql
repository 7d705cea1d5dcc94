-- Each lead's current row.
SELECT * FROM dated_facts
QUALIFY row_number() OVER (PARTITION BY client_id, lead_id ORDER BY version DESC, load_seq DESC) = 1
