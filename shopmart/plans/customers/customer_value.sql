WITH placed AS (
    SELECT customer_id, order_date, sum(net) AS net,
        order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM sales
    WHERE customer_id IS NOT NULL
    GROUP BY order_id, customer_id, order_date
)
SELECT customer_id, count(*) AS order_count, sum(net)::DOUBLE AS net_sales,
    avg(net)::DOUBLE AS net_per_order, min(order_date) AS first_order_date,
    max(order_date) AS last_order_date, avg(gap) AS mean_days_between
FROM placed
GROUP BY customer_id
