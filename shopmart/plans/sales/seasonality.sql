WITH calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS day
    FROM sales
),
daily AS (
    SELECT isodow(day)::INT AS weekday, month(day)::INT AS month, coalesce(sum(net), 0) AS net
    FROM calendar LEFT JOIN sales ON day = order_date
    GROUP BY day
)
SELECT period_kind, period_no, count(*) AS day_count, avg(net)::DOUBLE AS mean_daily_sales,
    avg(net)::DOUBLE / (SELECT nullif(avg(net), 0) FROM daily) AS seasonal_index
FROM daily UNPIVOT (period_no FOR period_kind IN (weekday, month))
GROUP BY period_kind, period_no
