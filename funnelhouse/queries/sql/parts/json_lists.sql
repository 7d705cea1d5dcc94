-- Each file's root array, or the arrays directly under its root object.
SELECT file_id, client_slug, NULL AS list_key, 0 AS list_no, root AS elements
FROM json_roots
WHERE json_type(root) = 'ARRAY'
UNION ALL
SELECT file_id, client_slug, m.key, min(m.id), arg_max(m.value, m.id)
FROM json_roots, json_each(CASE WHEN json_type(root) = 'OBJECT' THEN root END) m
GROUP BY file_id, client_slug, m.key
HAVING arg_max(m.type, m.id) = 'ARRAY'
