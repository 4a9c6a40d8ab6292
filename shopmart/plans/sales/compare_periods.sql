WITH monthly AS (
    SELECT category_id, order_month, sum(net) AS net
    FROM sales LEFT JOIN shop_products USING (product_id)
    GROUP BY ALL
),
grid AS (
    SELECT category_id, unnest((
        SELECT generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH) FROM sales
    ))::DATE AS order_month
    FROM (SELECT DISTINCT category_id FROM monthly)
),
compared AS (
    SELECT grid.*, coalesce(net, 0) AS current, lag(coalesce(net, 0), 1) OVER months AS month_ago,
        lag(coalesce(net, 0), 12) OVER months AS year_ago
    FROM grid
    LEFT JOIN monthly ON grid.category_id IS NOT DISTINCT FROM monthly.category_id
        AND grid.order_month = monthly.order_month
    WINDOW months AS (PARTITION BY grid.category_id ORDER BY grid.order_month)
)
SELECT category_id, order_month, current::DOUBLE AS net_sales,
    month_ago::DOUBLE AS prior_month_sales, year_ago::DOUBLE AS prior_year_sales,
    (current - month_ago)::DOUBLE AS mom_change, (current - year_ago)::DOUBLE AS yoy_change,
    mom_change / nullif(month_ago, 0) AS mom_rate, yoy_change / nullif(year_ago, 0) AS yoy_rate
FROM compared
