-- Each landed page with its body as JSON; null if the page is broken.
SELECT page_id, client_id, fetched_at,
       CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body::JSON END AS root
FROM lead_pages
