WITH steps AS (
    SELECT customer_id, order_id,
        lead(order_id) OVER (PARTITION BY customer_id ORDER BY ordered_at, order_id) AS next_id
    FROM shop_orders
    WHERE customer_id IS NOT NULL
    QUALIFY next_id IS NOT NULL
),
contents AS (
    SELECT DISTINCT order_id, category_id
    FROM order_lines JOIN shop_products USING (product_id)
    WHERE category_id IS NOT NULL
),
departures AS (
    SELECT customer_id, next_id, category_id AS from_category,
        count(*) OVER (PARTITION BY category_id) AS all_steps
    FROM steps JOIN contents USING (order_id)
)
SELECT from_category, category_id AS to_category, count(*) AS step_count,
    count(DISTINCT customer_id) AS customers, step_count / all_steps AS follow_rate
FROM departures JOIN contents ON next_id = order_id
GROUP BY from_category, to_category, all_steps
