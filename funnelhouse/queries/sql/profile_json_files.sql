SELECT r.file_id, coalesce(root_kind.kind, 'invalid') AS root_type,
       if(preference IS NULL, 0, json_array_length(elements))::BIGINT AS known_cnt,
       coalesce(json_array_length(elements), 0)::BIGINT AS record_cnt,
       first_kind.kind AS first_type,
       CASE WHEN first_type = 'object' THEN
           array_to_string(list_sort(list_distinct(json_keys(elements, '$[0]')))[:40], ',')
       END AS first_keys
FROM json_roots r
LEFT JOIN (
    SELECT *, if(list_key IS NULL, 0,
                 list_position(['records', 'items', 'leads', 'data', 'result'], list_key)) AS preference
    FROM json_lists
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY preference NULLS LAST, list_no) = 1
) USING (file_id)
LEFT JOIN json_kinds root_kind ON root_kind.type = json_type(root)
LEFT JOIN json_kinds first_kind ON first_kind.type = json_type(elements, '$[0]')
