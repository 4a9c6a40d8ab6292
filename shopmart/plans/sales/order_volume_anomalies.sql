WITH grid AS (
    SELECT channel, unnest((
        SELECT generate_series(min(order_date), max(order_date), INTERVAL 1 DAY) FROM dated_orders
    ))::DATE AS calendar_date
    FROM (SELECT DISTINCT channel FROM shop_orders)
),
daily AS (
    SELECT grid.*, count(order_id) AS order_count
    FROM grid
    LEFT JOIN dated_orders
        ON grid.channel IS NOT DISTINCT FROM dated_orders.channel AND calendar_date = order_date
    GROUP BY ALL
)
SELECT *, avg(order_count) OVER baseline AS baseline_mean,
    stddev_samp(order_count) OVER baseline AS baseline_stddev,
    CASE
        WHEN abs(order_count - baseline_mean) < 3 THEN 'none'
        WHEN abs(order_count - baseline_mean) <= 3 * baseline_stddev + 1e-9 THEN 'none'
        WHEN order_count > baseline_mean THEN 'high'
        ELSE 'low'
    END AS anomaly
FROM daily
WINDOW baseline AS (
    PARTITION BY channel, isodow(calendar_date) ORDER BY calendar_date
    ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING
)
QUALIFY calendar_date - min(calendar_date) OVER () >= 56
