SELECT event_at::DATE AS event_date, event_type, count(*) AS delivered_rows,
    count(DISTINCT event_id) AS event_count,
    count(DISTINCT event_id) FILTER (received_at < event_at) AS early_events,
    count(DISTINCT event_id) FILTER (received_at > event_at + INTERVAL 1 HOUR) AS late_events,
    count(DISTINCT event_id) FILTER (received_at::DATE > event_at::DATE) AS next_day_events,
    max(epoch_us(received_at) - epoch_us(event_at)) / 1e6 AS max_delay_seconds
FROM shop_events
GROUP BY ALL
