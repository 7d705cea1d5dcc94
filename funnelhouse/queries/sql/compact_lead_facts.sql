SELECT client_id,
       (SELECT count(*) FROM lead_facts f WHERE f.client_id = h.client_id) AS rows_before,
       count(*) AS rows_after, count(DISTINCT lead_id) AS lead_cnt,
       coalesce(sum(price), 0)::DECIMAL(28, 2) AS price_sum,
       count(*) FILTER (status_id IN (142, 143)) AS closed_row_cnt
FROM history h
GROUP BY client_id
