SELECT client_id, client_slug, integration_id,
       if(regexp_matches(address, '^https?://', 'i'), '', 'https://') || address AS account_domain,
       zone AS timezone, problem, loadable
FROM registry
