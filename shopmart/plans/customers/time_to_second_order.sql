WITH customers AS (
    SELECT channel, lead(order_date) OVER in_order AS second_day,
        (coalesce(second_day, max(order_date) OVER ()) - order_date)::INT AS duration_days
    FROM dated_orders
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY ordered_at, order_id)
    QUALIFY customer_id IS NOT NULL AND row_number() OVER in_order = 1
),
durations AS (
    SELECT channel, duration_days,
        sum(count(*)) OVER (PARTITION BY channel ORDER BY duration_days DESC)::BIGINT AS at_risk,
        count(second_day) AS repeaters
    FROM customers
    GROUP BY channel, duration_days
)
SELECT *, product(1 - repeaters / at_risk) OVER (PARTITION BY channel ORDER BY duration_days)
    AS share_waiting
FROM durations
WHERE repeaters > 0
