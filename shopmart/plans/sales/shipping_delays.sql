SELECT order_year, ship_country, count(*) FILTER (delay IS NULL) AS unshipped_lines,
    count(*) FILTER (delay < 0) AS negative_lines, count(*) FILTER (delay >= 0) AS measured_lines,
    avg(delay) FILTER (delay >= 0) AS mean_days,
    quantile_cont(delay, 0.9) FILTER (delay >= 0) AS p90_days,
    avg((delay <= 3)::INT) FILTER (delay >= 0) AS on_time_share
FROM (SELECT *, shipped_on - order_date AS delay FROM sales)
GROUP BY ALL
