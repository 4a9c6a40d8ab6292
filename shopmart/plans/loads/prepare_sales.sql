SELECT order_month, count(DISTINCT order_id) AS order_count, count(*) AS line_count,
    sum(quantity)::BIGINT AS units, sum(net)::DOUBLE AS net_sales
FROM sales
GROUP BY order_month
