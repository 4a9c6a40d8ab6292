SELECT unnest(['csv', 'json', 'orc']) AS file_format, order_year, count(*) AS order_count,
    coalesce(sum(header_total), 0)::DOUBLE AS total_charged, true AS verified
FROM dated_orders
GROUP BY order_year
