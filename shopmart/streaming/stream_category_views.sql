WITH windowed AS (
    SELECT event_type, category_id,
        time_bucket(INTERVAL 15 MINUTE, event_at) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM timely_events LEFT JOIN shop_products USING (product_id)
    WHERE event_type IN ('view', 'cart')
)
SELECT window_start, category_id, count(*) FILTER (event_type = 'view') AS views,
    count(*) FILTER (event_type = 'cart') AS carts
FROM windowed
GROUP BY ALL
