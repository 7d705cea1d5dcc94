WITH sales AS (
    SELECT * FROM latest WHERE status_id = 142 AND price > 0 AND created_at IS NOT NULL
), touches AS (
    SELECT client_id, lead_id AS sale_id, price, lead_id, created_at, source FROM sales
    UNION ALL
    SELECT s.client_id, s.lead_id, s.price, t.lead_id, t.created_at, t.source
    FROM sales s JOIN latest t ON t.client_id = s.client_id AND t.phone = s.phone
    WHERE s.phone <> '' AND epoch_us(s.created_at) - epoch_us(t.created_at) BETWEEN 1 AND 720 * 3.6e9
), credits AS (
    SELECT *, count(*) OVER (PARTITION BY client_id, sale_id) AS touch_cnt,
           row_number() OVER (PARTITION BY client_id, sale_id ORDER BY created_at, lead_id) AS place
    FROM touches
)
SELECT client_id, nullif(source, '') AS source,
       sum(if(place = 1, price, 0))::DECIMAL(28, 2) AS first_touch_sum,
       sum(if(lead_id = sale_id, price, 0))::DECIMAL(28, 2) AS last_touch_sum,
       sum(price::DOUBLE / touch_cnt) AS linear_sum
FROM credits
GROUP BY client_id, nullif(source, '')
