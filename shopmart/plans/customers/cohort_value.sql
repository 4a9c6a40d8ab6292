WITH joined AS (
    SELECT customer_id, min(order_month) AS cohort_month
    FROM sales
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
),
spent AS (
    SELECT cohort_month, datediff('month', cohort_month, order_month) AS months, sum(net) AS net
    FROM sales JOIN joined USING (customer_id)
    GROUP BY ALL
),
all_months AS (
    SELECT *, unnest(generate_series(
        0, datediff('month', cohort_month, (SELECT max(order_month) FROM sales))
    )) AS months
    FROM (SELECT cohort_month, count(*) AS cohort_size FROM joined GROUP BY ALL)
)
SELECT cohort_month, months::INT AS month_offset, cohort_size,
    coalesce(net, 0)::DOUBLE AS net_sales,
    (sum(net) OVER (PARTITION BY cohort_month ORDER BY months))::DOUBLE / cohort_size
        AS value_per_customer
FROM all_months LEFT JOIN spent USING (cohort_month, months)
