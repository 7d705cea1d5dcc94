SELECT file_id, target_slug,
       coalesce(min(r.client_id), if(target_slug = 'legacy_studio', 1, NULL)) AS client_id,
       CASE WHEN min(r.client_id) IS NOT NULL THEN 'registry'
            WHEN target_slug = 'legacy_studio' THEN 'fallback'
            ELSE 'unresolved' END AS origin
FROM (
    SELECT file_id, nullif(trim(client_slug, (FROM white_space)), '') AS target_slug
    FROM staged_files
)
LEFT JOIN registry r ON r.client_slug = target_slug AND r.address IS NOT NULL
GROUP BY file_id, target_slug
