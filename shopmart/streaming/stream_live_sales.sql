SELECT time_bucket(INTERVAL 15 MINUTE, event_at) AS window_start,
    window_start + INTERVAL 15 MINUTE AS window_end,
    count(*) AS purchases, coalesce(sum(amount), 0)::DOUBLE AS purchase_value
FROM unique_events
WHERE event_type = 'purchase'
GROUP BY window_start
