SELECT nullif(trim(client_slug, (FROM white_space)), '') AS target_slug, field, kind,
       field IN ('client_id', 'client_slug') OR field IN (
           SELECT column_name FROM (DESCRIBE raw_leads) OFFSET 3
       ) AS is_declared,
       count(*) AS record_cnt, count(DISTINCT file_id) AS file_cnt
FROM (
    SELECT file_id, client_slug, m.key AS field, arg_max(m.type, m.id) AS type
    FROM (
        SELECT file_id, client_slug, record, row_number() OVER () AS record_no
        FROM (SELECT file_id, client_slug, unnest(elements -> '$[*]') AS record FROM json_lists)
        WHERE json_type(record) = 'OBJECT'
    ), json_each(record) m
    GROUP BY file_id, client_slug, record_no, m.key
)
JOIN json_kinds USING (type)
GROUP BY target_slug, field, kind
