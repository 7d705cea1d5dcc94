-- The root value of each staged JSON file; null unless the file is valid.
SELECT file_id, client_slug, CASE WHEN json_valid(text) THEN text::JSON END AS root
FROM (
    SELECT *, regexp_replace(body, '^\x{FEFF}', '') AS text
    FROM staged_files
    WHERE kind = 'leads_json'
)
