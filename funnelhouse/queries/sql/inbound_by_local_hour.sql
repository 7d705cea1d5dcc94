SELECT client_id, isodow(clock)::INT AS weekday, hour(clock)::INT AS hour,
       count(*) AS lead_cnt, count(*) FILTER (status_id = 142) AS won_cnt,
       count(*) / sum(count(*)) OVER (PARTITION BY client_id) AS share
FROM (SELECT *, timezone(zone, created_at) AS clock FROM zoned_leads WHERE created_at IS NOT NULL)
GROUP BY client_id, isodow(clock), hour(clock)
