WITH marked AS (
    SELECT client_id, status_id, budget,
           nullif(lower(trim(source, (FROM white_space))), '') AS source,
           nullif(lower(trim(utm_source, (FROM white_space))), '') AS utm_source,
           nullif(lower(trim(utm_campaign, (FROM white_space))), '') AS utm_campaign
    FROM latest
)
SELECT client_id,
       (3 - grouping(source) - grouping(utm_source) - grouping(utm_campaign))::INT AS level,
       source, utm_source, utm_campaign, count(*) AS lead_cnt,
       count(*) FILTER (status_id = 142) AS won_cnt, count(*) FILTER (status_id = 143) AS lost_cnt,
       sum(if(status_id = 142, budget, 0))::DECIMAL(28, 2) AS won_sum,
       won_cnt / nullif(won_cnt + lost_cnt, 0) AS win_rate
FROM marked
GROUP BY client_id, ROLLUP (source, utm_source, utm_campaign)
