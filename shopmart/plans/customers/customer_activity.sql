WITH calendar AS (
    SELECT unnest(generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH))::DATE
        AS month
    FROM sales
),
states AS (
    SELECT month, customer_id, bool_or(order_month = month) AS now,
        bool_or(order_month + INTERVAL 1 MONTH = month) AS just_before,
        bool_or(order_month < month) AS ever_before
    FROM calendar LEFT JOIN sales ON order_month <= month
    GROUP BY ALL
)
SELECT month AS order_month, count(customer_id) FILTER (now) AS active_customers,
    count(customer_id) FILTER (now AND NOT ever_before) AS new_customers,
    count(customer_id) FILTER (now AND just_before) AS retained_customers,
    count(customer_id) FILTER (now AND ever_before AND NOT just_before) AS reactivated_customers,
    count(customer_id) FILTER (just_before AND NOT now) AS lapsed_customers
FROM states
GROUP BY month
