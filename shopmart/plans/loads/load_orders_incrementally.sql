SELECT year(loaded_at)::INT AS load_year, order_month, count(*) AS added_orders,
    count(*) FILTER (loaded_at > ordered_at + INTERVAL 24 HOUR) AS late_orders,
    coalesce(sum(header_total), 0)::DOUBLE AS added_total,
    sum(count(*)) OVER (PARTITION BY order_month ORDER BY load_year)::BIGINT AS stored_orders
FROM dated_orders
GROUP BY load_year, order_month
