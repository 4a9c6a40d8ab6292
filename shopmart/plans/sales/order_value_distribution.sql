WITH order_values AS (
    SELECT order_id, order_year, channel, sum(net) AS net FROM sales GROUP BY ALL
)
SELECT order_year, channel, count(*) AS order_count, avg(net)::DOUBLE AS mean_value,
    stddev_samp(net) AS stddev_value, quantile_cont(net::DOUBLE, 0.25) AS p25,
    quantile_cont(net::DOUBLE, 0.5) AS p50, quantile_cont(net::DOUBLE, 0.75) AS p75,
    quantile_cont(net::DOUBLE, 0.9) AS p90, quantile_cont(net::DOUBLE, 0.99) AS p99
FROM order_values
GROUP BY ALL
