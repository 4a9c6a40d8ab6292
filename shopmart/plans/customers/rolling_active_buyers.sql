WITH calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
        AS calendar_date
    FROM dated_orders
)
SELECT calendar_date,
    count(DISTINCT customer_id) FILTER (order_date = calendar_date) AS buyers_1d,
    count(DISTINCT customer_id) FILTER (order_date > calendar_date - 7) AS buyers_7d,
    count(DISTINCT customer_id) AS buyers_30d
FROM calendar LEFT JOIN dated_orders ON order_date BETWEEN calendar_date - 29 AND calendar_date
GROUP BY calendar_date
