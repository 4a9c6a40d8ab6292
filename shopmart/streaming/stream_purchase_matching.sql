SELECT event_id, purchases.order_id, amount, header_total,
    CASE
        WHEN shop_orders.order_id IS NULL THEN 'unmatched'
        WHEN amount = header_total THEN 'matched'
        ELSE 'amount_differs'
    END AS outcome
FROM (SELECT * FROM unique_events WHERE event_type = 'purchase') purchases
LEFT JOIN shop_orders ON purchases.order_id = shop_orders.order_id
    AND ordered_at BETWEEN event_at - INTERVAL 10 MINUTE AND event_at + INTERVAL 10 MINUTE
