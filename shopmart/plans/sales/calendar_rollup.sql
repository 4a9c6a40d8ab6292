SELECT grouping(order_year, order_quarter, order_month, order_date)::INT AS grouping_level,
    order_year, order_quarter, order_month, order_date, count(*) AS line_count,
    count(DISTINCT order_id) AS order_count, coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(net), 0)::DOUBLE AS net_sales
FROM (SELECT *, quarter(order_date)::INT AS order_quarter FROM sales)
GROUP BY ROLLUP (order_year, order_quarter, order_month, order_date)
