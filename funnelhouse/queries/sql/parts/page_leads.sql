-- What a sync looks at in each landed lead: its id, its update time and its stamps.
SELECT page_id, client_id, numbers[1] AS lead_id, numbers[1] > 0 AS has_id, numbers[2] AS updated_at,
       (lead ->> 'client_id') IS NOT NULL
           AND (json_type(lead, 'client_id') = 'VARCHAR' OR numbers[3] IS DISTINCT FROM client_id)
       OR coalesce((lead ->> 'client_slug') != client_slug, false) AS is_foreign
FROM (
    SELECT *, [if(number = floor(number), try_cast(number AS BIGINT), NULL) FOR number IN [
               -- A fraction is ruled out as text, since a double would round a long one away.
               try_cast(trim(lead ->> name, spaces)
                   .regexp_replace('.*(\.\d*[1-9]0*|[eE]-\d{3,})$', '') AS DOUBLE)
               FOR name IN ['id', 'updated_at', 'client_id']]] AS numbers
    FROM (SELECT page_id, client_id, unnest(root -> '$._embedded.leads[*]') AS lead FROM page_roots),
         (FROM white_space) w(spaces)
    WHERE json_type(lead) = 'OBJECT'
)
LEFT JOIN registry USING (client_id)
