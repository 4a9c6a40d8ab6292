WITH counts AS (
    SELECT attribute, value, order_month, count(*) AS orders
    FROM (
        SELECT order_month, unnest(['channel', 'ship_country', 'order_status']) AS attribute,
            unnest([channel, ship_country, order_status]) AS value
        FROM dated_orders
    )
    GROUP BY ALL
),
earlier AS (
    SELECT * REPLACE ((order_month + INTERVAL 1 MONTH)::DATE AS order_month) FROM counts
),
shares AS (
    SELECT coalesce(c.attribute, e.attribute) AS name,
        coalesce(c.order_month, e.order_month) AS month, c.orders, e.orders AS prior_orders,
        coalesce(c.orders, 0) / sum(c.orders) OVER (PARTITION BY name, month)
            - coalesce(e.orders, 0) / sum(e.orders) OVER (PARTITION BY name, month) AS shift
    FROM counts c
    FULL JOIN earlier e ON c.attribute = e.attribute AND c.order_month = e.order_month
        AND c.value IS NOT DISTINCT FROM e.value
)
SELECT name AS attribute, month AS order_month, sum(orders)::BIGINT AS order_count,
    count(*) FILTER (prior_orders IS NULL) AS new_values,
    count(*) FILTER (orders IS NULL) AS vanished_values, sum(abs(shift)) / 2 AS drift
FROM shares
WHERE shift IS NOT NULL
GROUP BY ALL
