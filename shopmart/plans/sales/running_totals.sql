WITH daily AS (
    SELECT product_id, order_year, order_date, sum(net) AS net FROM sales GROUP BY ALL
)
SELECT product_id, order_date, net::DOUBLE AS net_sales,
    sum(net) OVER (PARTITION BY product_id, order_year ORDER BY order_date)::DOUBLE AS ytd_sales,
    sum(net) OVER (
        PARTITION BY product_id ORDER BY order_date RANGE INTERVAL 27 DAY PRECEDING
    )::DOUBLE AS trailing_sales,
    trailing_sales / 28 AS trailing_daily_mean
FROM daily
