SELECT customer_id, count(*) AS order_count,
    coalesce(sum(header_total), 0)::DOUBLE AS total_charged, min(ordered_at) AS first_order_at,
    max(ordered_at) AS last_order_at, last(channel ORDER BY ordered_at, order_id) AS last_channel
FROM shop_orders
WHERE customer_id IS NOT NULL
GROUP BY customer_id
