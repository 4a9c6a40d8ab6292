SELECT date_trunc('hour', event_at) AS window_start, window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS purchases, coalesce(sum(amount), 0)::DOUBLE AS purchase_value
FROM timely_events
WHERE event_type = 'purchase'
GROUP BY window_start
