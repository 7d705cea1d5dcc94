-- Every amount of the report as text, rounded half to even.
SELECT amount, replace(format('{:,}', (
           floor(amount) + (amount % 1 > 0.5 OR (amount % 1 = 0.5 AND floor(amount) % 2 = 1))::INT
       )::HUGEINT), ',', ' ') || ' ₽' AS spelled
FROM (
    SELECT won_sum AS amount FROM figures
    UNION SELECT lost_sum FROM figures
    UNION SELECT sum_price FROM ranked_reasons
)
