WITH buying AS (
    SELECT DISTINCT customer_id, min(order_month) OVER (PARTITION BY customer_id) AS cohort_month,
        date_diff('month', cohort_month, order_month) AS month_offset
    FROM sales
    WHERE customer_id IS NOT NULL
),
grid AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size, unnest(generate_series(
        0, date_diff('month', cohort_month, (SELECT max(order_month) FROM sales))
    ))::INT AS month_offset
    FROM buying
    GROUP BY cohort_month
)
SELECT cohort_month, grid.month_offset, cohort_size, count(customer_id) AS buyers,
    buyers / cohort_size AS retention
FROM grid LEFT JOIN buying USING (cohort_month, month_offset)
GROUP BY cohort_month, grid.month_offset, cohort_size
