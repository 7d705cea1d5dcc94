-- Each tenant with its first integration and its usable zone.
SELECT *, problem IS NULL AS loadable
FROM (
    SELECT t.id AS client_id, t.client_slug, i.id AS integration_id,
           nullif(rtrim(trim(i.account_domain, (FROM white_space)), '/'), '') AS address,
           coalesce(z.name, 'Asia/Yekaterinburg') AS zone,
           CASE WHEN i.id IS NULL THEN 'no_integration'
                WHEN nullif(rtrim(trim(i.account_domain, (FROM white_space)), '/'), '') IS NULL
                    THEN 'blank_domain'
                WHEN t.is_enabled IS NOT TRUE THEN 'disabled' END AS problem
    FROM tenants t
    LEFT JOIN integrations i ON i.client_id = t.id
    LEFT JOIN pg_timezone_names() z ON z.name = t.timezone
    QUALIFY row_number() OVER (PARTITION BY t.id ORDER BY i.id) = 1
)
